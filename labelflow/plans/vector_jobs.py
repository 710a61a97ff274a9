"""Word-vector jobs: clean vectors, embedding matrices and vector features of comments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.operators import vectors as vec
from labelflow.operators import vocab
from labelflow.plans import sql as _sql
from labelflow.plans.common import all_texts, split_word_vocab, test_distinct
from labelflow.plans.vocab_jobs import encoded_test, treebank_vocab
from labelflow.session import source_output, write_json_report
from labelflow.sources.corpus import ID, TEXT
from labelflow.sources.tables import read_table

DIM = 50
log = logging.getLogger(__name__)


def clean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.clean_vectors(read_table(spark, data_dir, "word_vectors"), DIM)


def load_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean 50-value vectors, one per word; reports and writes the result."""
    raw = read_table(spark, data_dir, "word_vectors")
    dropped = vec.wrong_width_rows(raw, DIM).first()["dropped"]
    log.info("word vectors: %d rows dropped for a width other than %d", dropped, DIM)
    write_json_report(spark, [{"dropped_wrong_width": int(dropped), "dim": DIM}],
                      "load_word_vectors", "report")
    path = source_output(spark, "load_word_vectors", data_dir, "vectors")
    vec.clean_vectors(raw, DIM).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("word", "vector")


def vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation over all components of the clean vectors."""
    return vec.vector_stats(clean_word_vectors(spark, data_dir))


def truncate_vectors(spark: SparkSession, data_dir: str, dim: int = 20) -> DataFrame:
    """Clean vectors cut to their first 20 components."""
    return vec.truncate_vectors(clean_word_vectors(spark, data_dir), dim).select("word", "vector")


def aligned_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.align_vectors_zero(split_word_vocab(spark, data_dir), clean_word_vectors(spark, data_dir), DIM)


def align_vectors_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding matrix over the frequency vocabulary; misses and padding are zeros."""
    return aligned_zero(spark, data_dir)


def align_vectors_normal(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Embedding matrix whose misses and padding draw from the vectors' normal moments."""
    return vec.align_vectors_normal(split_word_vocab(spark, data_dir),
                                    clean_word_vectors(spark, data_dir), DIM, seed)


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary words with no vector; reports the zero-sum rows of the zero-aligned matrix."""
    words = split_word_vocab(spark, data_dir)
    vectors = clean_word_vectors(spark, data_dir)
    zero_rows = vec.zero_sum_rows(vec.align_vectors_zero(words, vectors, DIM)).first()["zero_rows"]
    log.info("embedding matrix: %d rows sum to zero, padding included", zero_rows)
    write_json_report(spark, [{"zero_sum_rows": int(zero_rows)}], "vector_coverage", "report")
    return vec.missing_words(words, vectors).select("token_id", "word")


def pruned_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.prune_vectors(treebank_vocab(spark, data_dir), clean_word_vectors(spark, data_dir))


def prune_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of corpus words only, renumbered from 0 in first-appearance order."""
    return pruned_matrix(spark, data_dir)


def sentinel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.add_sentinels(pruned_matrix(spark, data_dir), DIM)


def add_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned matrix plus an unknown row of zeros and an end row of -1."""
    return sentinel_matrix(spark, data_dir)


def unknown_aware_sequences(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None):
    """(comment_id, ids) over the pruned matrix, misses sent to the unknown row; and m."""
    pruned = pruned_matrix(spark, data_dir).cache() if matrix is None else matrix
    m = pruned.count()
    test = test_distinct(spark, data_dir)
    seqs = vocab.encode_tokens(test, ID, text.treebank_tokens(TEXT), pruned, word="token",
                               token_id="row_id", unknown_id=F.lit(m).cast("bigint"),
                               bounded_vocab=False)
    return seqs, m


def encode_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treebank tokens as rows of the pruned matrix; misses become the unknown row."""
    seqs, _ = unknown_aware_sequences(spark, data_dir)
    return seqs.select(ID, F.col("ids").cast("array<bigint>").alias("ids"))


def pad_right(spark: SparkSession, data_dir: str, maxlen: int = 500) -> DataFrame:
    """Unknown-aware sequences of exactly 500 ids, padded behind with the end id."""
    seqs, m = unknown_aware_sequences(spark, data_dir)
    return seqs.select(ID, vocab.pad_right(F.col("ids").cast("array<bigint>"), maxlen, m + 1).alias("ids"))


def embed_sequences(spark: SparkSession, data_dir: str, maxlen: int = 100) -> DataFrame:
    """Left-padded sequences of 100 ids as one flat array of their 50-value vectors."""
    seqs = encoded_test(spark, data_dir).select(ID, vocab.pad_left("ids", maxlen).alias("ids"))
    return vec.embed_sequences(seqs, ID, "ids", aligned_zero(spark, data_dir), DIM)


def pool_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum of each comment's word vectors per dimension."""
    return vec.pool_vectors(encoded_test(spark, data_dir), ID, "ids", aligned_zero(spark, data_dir), DIM)


# SQL statements of the same results, for checks.
def infer_missing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus words without a pretrained vector, each with the mean vector of the words around it."""
    docs = all_texts(spark, data_dir).select(text.split_words(TEXT).alias("_words"))
    return vec.infer_vectors(docs, "_words", clean_word_vectors(spark, data_dir), DIM)


LOAD_WORD_VECTORS_SQL = f"""WITH {_sql.CLEAN_VECTORS_CTE} SELECT word, vector FROM clean_vectors"""

TRUNCATE_VECTORS_SQL = f"""WITH {_sql.CLEAN_VECTORS_CTE}
SELECT word, list_slice(vector, 1, 20) AS vector FROM clean_vectors"""

VECTOR_STATS_SQL = f"""WITH {_sql.CLEAN_VECTORS_CTE},
x AS (SELECT CAST(unnest(vector) AS DOUBLE) AS x FROM clean_vectors)
SELECT avg(x) AS mean, stddev_pop(x) AS std FROM x"""

ALIGN_VECTORS_ZERO_SQL = f"""WITH {_sql.FREQUENCY_VOCAB_CTE}, {_sql.CLEAN_VECTORS_CTE}
SELECT v.token_id, coalesce(c.vector, list_transform(range(50), lambda x: CAST(0 AS FLOAT))) AS vector,
       c.vector IS NOT NULL AS found
FROM vocab v LEFT JOIN clean_vectors c USING (word)
UNION ALL SELECT 0, list_transform(range(50), lambda x: CAST(0 AS FLOAT)), false"""

VECTOR_COVERAGE_SQL = f"""WITH {_sql.FREQUENCY_VOCAB_CTE}, {_sql.CLEAN_VECTORS_CTE}
SELECT token_id, word FROM vocab WHERE word NOT IN (SELECT word FROM clean_vectors)"""

INFER_MISSING_VECTORS_SQL = f"""WITH {_sql.CLEAN_VECTORS_CTE},
docs AS (SELECT row_number() OVER () AS doc, {_sql.split_words_sql('comment_text')} AS ws
         FROM (SELECT comment_text FROM train_comments UNION ALL SELECT comment_text FROM test_comments)),
tokens AS (SELECT doc, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM docs),
missing AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM clean_vectors)),
near AS (SELECT m.word, c.vector
         FROM missing m JOIN tokens t ON t.doc = m.doc AND t.pos <> m.pos AND abs(t.pos - m.pos) <= 5
         JOIN clean_vectors c ON c.word = t.word),
parts AS (SELECT word, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM near),
means AS (SELECT word, i, count(*) AS n, avg(CAST(x AS DOUBLE)) AS x FROM parts GROUP BY word, i),
inferred AS (SELECT word, any_value(n) AS n, list(x ORDER BY i) AS vector FROM means GROUP BY word)
SELECT w.word, coalesce(n, 0) AS neighbours, vector
FROM (SELECT DISTINCT word FROM missing) w LEFT JOIN inferred USING (word)"""
