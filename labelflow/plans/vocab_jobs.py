"""Vocabulary jobs: word counts, vocabularies and id sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.functions import text
from labelflow.operators import labels as label_ops
from labelflow.operators import vocab
from labelflow.plans import sql as _sql
from labelflow.plans.common import (VOCAB_WORDS, all_texts, doc_bucket, doc_order,
                                    split_word_vocab, test_distinct, train_clean, with_doc_order)
from labelflow.session import output_path
from labelflow.sources.corpus import ID, TEXT
from labelflow.sources.tables import read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and document counts of every split word over both tables."""
    return vocab.word_counts(all_texts(spark, data_dir), text.split_words(TEXT))


class WordCountStore:
    """Word counts kept as a table that later fits update.

    Each update merges new counts into the stored ones and writes the next
    version; ``current`` always points at the latest complete version, so
    a failed update leaves the stored counts as they were.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/v={versions[-1]}")

    def replace(self, counts: DataFrame) -> DataFrame:
        """Store ``counts`` as a new version, dropping what was stored."""
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 0
        counts.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        return self.current()

    def update(self, counts: DataFrame) -> DataFrame:
        """Merge ``counts`` into the stored counts (adding occurrences and documents)."""
        stored = self.current()
        merged = counts if stored is None else vocab.merge_word_counts(stored, counts)
        return self.replace(merged)


def incremental_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts fitted on the training comments, then updated in place with the test comments."""
    store = WordCountStore(spark, output_path(spark, "incremental_word_counts"))
    train = read_table(spark, data_dir, "train_comments")
    test = read_table(spark, data_dir, "test_comments")
    store.replace(vocab.word_counts(train, text.split_words(TEXT)))
    return store.update(vocab.word_counts(test, text.split_words(TEXT))).select(
        "word", "occurrences", "documents")


def label_word_counts(spark: SparkSession, data_dir: str, top_k: int = 50) -> DataFrame:
    """The 50 most frequent non-stop words among clean training comments of each label."""
    train = train_clean(spark, data_dir)
    positive = label_ops.positive_rows(train, ID, [TEXT])
    words = positive.select("label", F.explode(text.remove_stopwords(text.split_words(TEXT))).alias("word"))
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    top = vocab.top_words_per_group(counts, "label", "word", "count", top_k)
    return top.select("label", "rank", "word", "count")


def frequency_vocab(spark: SparkSession, data_dir: str, num_words: int = VOCAB_WORDS) -> DataFrame:
    """The 30,000 most frequent split words numbered from 1; 0 is padding."""
    return split_word_vocab(spark, data_dir, num_words)


def treebank_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """(token, token_id) by first appearance over training rows, then test rows."""
    docs = with_doc_order(all_texts(spark, data_dir))
    return vocab.first_seen_vocab(docs, text.treebank_tokens(TEXT), doc_order(), doc_bucket())


def first_seen_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treebank tokens numbered from 0 by first appearance, train then test."""
    return treebank_vocab(spark, data_dir)


def encoded_test(spark: SparkSession, data_dir: str, num_words: int = VOCAB_WORDS) -> DataFrame:
    """(comment_id, ids): split words of distinct test comments as frequency-vocab ids."""
    words = split_word_vocab(spark, data_dir, num_words)
    test = test_distinct(spark, data_dir)
    return vocab.encode_tokens(test, ID, text.split_words(TEXT), words, max_id=num_words)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test comment's words as vocabulary ids; unknown and rare words dropped."""
    return encoded_test(spark, data_dir)


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded sequences turned back into words, for inspection."""
    words = split_word_vocab(spark, data_dir)
    seqs = encoded_test(spark, data_dir)
    return vocab.decode_ids(seqs, ID, "ids", words)


def pad_left(spark: SparkSession, data_dir: str, maxlen: int = 100) -> DataFrame:
    """Sequences of exactly 100 ids: the last ids, zeros in front."""
    return encoded_test(spark, data_dir).select(ID, vocab.pad_left("ids", maxlen).alias("ids"))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment, vocabulary id) presence rows."""
    return vocab.bag_of_words(encoded_test(spark, data_dir), ID, "ids")


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct split words, with the exact occurrence count."""
    words = all_texts(spark, data_dir).select(F.explode(text.split_words(TEXT)).alias("w"))
    return words.agg(F.approx_count_distinct("w", rsd).cast("bigint").alias("words"),
                     F.count(F.lit(1)).cast("bigint").alias("total"))


# SQL statements of the same results, for checks.
WORD_COUNTS_SQL = f"""WITH docs AS (
    SELECT row_number() OVER () AS doc, {_sql.split_words_sql('comment_text')} AS ws
    FROM (SELECT comment_text FROM train_comments UNION ALL SELECT comment_text FROM test_comments)),
words AS (SELECT doc, unnest(ws) AS word FROM docs)
SELECT word, count(*) AS occurrences, count(DISTINCT doc) AS documents FROM words GROUP BY word"""

INCREMENTAL_WORD_COUNTS_SQL = WORD_COUNTS_SQL

LABEL_WORD_COUNTS_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE},
positive AS (SELECT label, comment_text FROM clean_train UNPIVOT (value FOR label IN ({_sql.LABEL_LIST}))
             WHERE value = 1),
words AS (SELECT label, unnest({_sql.stop_filter_sql(_sql.split_words_sql('comment_text'))}) AS word
          FROM positive),
counted AS (SELECT label, word, count(*) AS count FROM words GROUP BY label, word),
ranked AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS INTEGER)
                  AS rank, word, count FROM counted)
SELECT label, rank, word, count FROM ranked WHERE rank <= 50"""

FREQUENCY_VOCAB_SQL = f"""WITH {_sql.FREQUENCY_VOCAB_CTE}
SELECT token_id, word, count FROM vocab"""

ENCODE_TOKENS_SQL = f"""WITH {_sql.ENCODED_TEST_CTE}
SELECT comment_id, ids FROM encoded"""

PAD_LEFT_SQL = f"""WITH {_sql.ENCODED_TEST_CTE},
padded AS (SELECT comment_id, list_concat(list_transform(range(100), lambda x: 0), ids) AS p FROM encoded)
SELECT comment_id, list_slice(p, len(p) - 99, len(p)) AS ids FROM padded"""

BAG_OF_WORDS_SQL = f"""WITH {_sql.ENCODED_TEST_CTE}
SELECT DISTINCT comment_id, CAST(unnest(ids) AS INTEGER) AS token_id, 1 AS present FROM encoded"""

DECODE_IDS_SQL = f"""WITH {_sql.ENCODED_TEST_CTE},
e AS (SELECT comment_id, unnest(ids) AS token_id, generate_subscripts(ids, 1) AS pos FROM encoded),
w AS (SELECT e.comment_id, list(v.word ORDER BY e.pos) AS words FROM e JOIN vocab v USING (token_id)
      GROUP BY e.comment_id)
SELECT encoded.comment_id, coalesce(w.words, []::VARCHAR[]) AS words FROM encoded LEFT JOIN w USING (comment_id)"""
