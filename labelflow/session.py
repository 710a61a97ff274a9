"""Session helpers: shared scratch and output folders.

Jobs that cut lineage or keep outputs write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
and Spark runs in local mode (tests, a laptop) do we pick a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_OUTPUT_CONF = "labelflow.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="labelflow-")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs keep their side outputs (clean tables, reports, CSVs)."""
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/labelflow-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/labelflow-tmp/{name}-{uuid.uuid4().hex[:12]}"


def source_output(spark: SparkSession, job: str, source_dir: str, *parts: str) -> str:
    """Output folder of one job over one source, so that jobs on other sources leave it alone."""
    key = hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, f"{job}-{key}", *parts)


def write_json_report(spark: SparkSession, rows, *parts: str, schema=None,
                      source_dir: str | None = None) -> str:
    """Write a small report table (a list of dicts) as JSON lines, in place of an older one.

    Columns that may be null in every row need a ``schema``.  With ``source_dir``, reports
    on other sources stay.
    """
    path = source_output(spark, parts[0], source_dir, *parts[1:]) if source_dir else output_path(spark, *parts)
    report = spark.createDataFrame(rows, schema) if rows else spark.range(0)
    report.coalesce(1).write.mode("overwrite").json(path)
    return path


_written: set[str] = set()


def write_scratch(spark: SparkSession, df, name: str, **options: str) -> str:
    """Write ``df`` as Parquet under the checkpoint root; returns its folder."""
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    _written.add(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Gives a finished folder its final name, so that readers never see half of it."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"can't rename {source} to {target}")


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that `write_scratch` made in this run; others are left alone."""
    if path in _written:
        _written.remove(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` under the checkpoint root and read it back.

    Cuts lineage for tables that iterative fits read many times; a lost
    executor then re-reads the table instead of recomputing its plan.
    """
    return spark.read.parquet(write_scratch(spark, df, name))
