"""labelflow: multi-label comment scoring as Spark DataFrame jobs.

The package turns raw labelled and unlabelled comments into per-label
probabilities and evaluates and blends the score tables of many models.
Every step is a DataFrame transformation, so Catalyst plans it and the same
code runs on a laptop or a cluster:

* ``sources``   - typed reads of corpora, score files and word vectors, writers.
* ``functions`` - Column -> Column text helpers (tokenizers, n-grams, hashing).
* ``operators`` - DataFrame -> DataFrame building blocks (splits, vocabularies,
  TF-IDF, vector joins, metrics, blends, model fitting).
* ``plans``     - end-to-end jobs over a folder of tables, one per question.
* ``streaming`` - Structured Streaming ingestion and scoring of arriving comments.
"""

LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]

__all__ = ["LABELS"]
