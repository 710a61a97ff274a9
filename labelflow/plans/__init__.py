"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns a DataFrame; jobs that keep side
outputs (clean tables, reports, submission files) write them under
``labelflow.session.output_root``.
"""
