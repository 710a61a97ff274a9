"""Per-comment text jobs: cleaning, tokenizing and lexicon enrichment of test comments.

Each job reads the distinct test comments (one row per id) and returns one
row per comment.  Everything but ``fold_accents`` is a built-in expression,
so a job is one narrow stage after the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow import LABELS
from labelflow.functions import text
from labelflow.operators import enrich
from labelflow.operators.translate import Translator, round_trips
from labelflow.plans import sql as _sql
from labelflow.plans.common import test_distinct, train_clean
from labelflow.sources.corpus import ID, TEXT
from labelflow.sources.tables import read_table
from labelflow.session import source_output


def fill_missing_text(spark: SparkSession, data_dir: str, placeholder: str = "_NAN_") -> DataFrame:
    """Null comment text becomes a placeholder word; other texts stay byte for byte."""
    return test_distinct(spark, data_dir).select(ID, text.fill_missing(TEXT, placeholder).alias("text"))


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training and distinct test comments as one corpus with a ``split`` column."""
    train = train_clean(spark, data_dir).select(F.lit("train").alias("split"), ID, TEXT)
    test = test_distinct(spark, data_dir).select(F.lit("test").alias("split"), ID, TEXT)
    return train.unionByName(test)


def _tokens_job(spark, data_dir, fn, out="tokens"):
    return test_distinct(spark, data_dir).select(ID, fn(F.col(TEXT)).alias(out))


def drop_url_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens without URL tokens."""
    return _tokens_job(spark, data_dir, text.drop_url_tokens)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words with punctuation turned into separators."""
    return _tokens_job(spark, data_dir, text.split_words)


def regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased runs of two or more word characters."""
    return _tokens_job(spark, data_dir, text.regex_tokens)


def treebank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word, punctuation and clitic tokens."""
    return _tokens_job(spark, data_dir, text.treebank_tokens)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split words without English stop words and 'wikipedia', order and repeats kept."""
    return _tokens_job(spark, data_dir, lambda c: text.remove_stopwords(text.split_words(c)))


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word 1-grams then 2-grams of the regex tokens after stop-word removal."""
    kept = _tokens_job(spark, data_dir, lambda c: text.remove_stopwords(text.regex_tokens(c)), "_kept")
    return kept.select(ID, text.word_ngrams("_kept", 2).alias("grams"))


def keep_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only ASCII letters, spaces, '?' and '!' are kept."""
    return _tokens_job(spark, data_dir, text.keep_letters, out="text")


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accented and compatibility characters folded to plain forms (NFKD, marks dropped)."""
    return _tokens_job(spark, data_dir, text.fold_accents, out="text")


def rewrite_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered regex rules of the slang table applied to each text."""
    rules = enrich.regex_rules(read_table(spark, data_dir, "slang_rules"))
    return _tokens_job(spark, data_dir, lambda c: enrich.rewrite_text(c, rules), out="text")


def replace_slang_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-token slang, contraction and emoticon rules applied to URL-free tokens."""
    mapping = enrich.token_rule_map(read_table(spark, data_dir, "slang_rules"))
    return _tokens_job(
        spark, data_dir,
        lambda c: F.array_join(enrich.replace_tokens(text.drop_url_tokens(c), mapping), " "),
        out="text")


def lemmatize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word replaced by the lemma of its tagged part of speech."""
    table = enrich.lemma_table(read_table(spark, data_dir, "token_tags"),
                               read_table(spark, data_dir, "lemma_forms"))
    return enrich.lemmatize(test_distinct(spark, data_dir), ID, TEXT, table, "text")


def comment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon polarity of each comment's word tokens, with the match count."""
    lexicon = read_table(spark, data_dir, "polarity_lexicon")
    test = test_distinct(spark, data_dir)
    return enrich.polarity(test, ID, text.regex_tokens(TEXT), lexicon)


def polarity_token(spark: SparkSession, data_dir: str, placeholder: str = "unknown") -> DataFrame:
    """Text plus a word naming the sign and size of its polarity."""
    lexicon = read_table(spark, data_dir, "polarity_lexicon")
    test = test_distinct(spark, data_dir).select(ID, text.fill_missing(TEXT, placeholder).alias("text"))
    scores = enrich.polarity(test, ID, text.regex_tokens("text"), lexicon)
    return test.join(scores, ID).select(
        ID, F.concat(F.col("text"), F.lit(" "), enrich.polarity_word(F.col("polarity"))).alias("text"))


PIVOTS = ["es", "de", "fr"]


def back_translation_augment(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Clean training corpus round-tripped through es, de and fr, one corpus per pivot."""
    translations = read_table(spark, data_dir, "word_translations")
    train = train_clean(spark, data_dir).withColumn(TEXT, text.fill_missing(TEXT, "_NAN_"))
    out = enrich.back_translate(train, ID, text.split_words(TEXT), translations, PIVOTS, "en", TEXT)
    out = out.select(ID, "pivot", TEXT, "translated", *LABELS)
    if not write:
        return out
    path = source_output(spark, "back_translation_augment", data_dir)
    out.write.mode("overwrite").partitionBy("pivot").parquet(path)
    written = spark.read.parquet(path)
    return written.select(ID, "pivot", TEXT, "translated", *LABELS)


def augment_with_translator(spark: SparkSession, data_dir: str, translator: Translator) -> DataFrame:
    """Clean training corpus through ``translator`` to es, de and fr and back, one corpus per pivot.

    A comment whose translation fails keeps its original text, with ``translated`` false.
    """
    train = train_clean(spark, data_dir).withColumn(TEXT, text.fill_missing(TEXT, "_NAN_"))
    out = round_trips(train, TEXT, PIVOTS, translator)
    path = source_output(spark, "augment_with_translator", data_dir)
    out.write.mode("overwrite").partitionBy("pivot").parquet(path)
    return spark.read.parquet(path).select(ID, "pivot", TEXT, "translated", *LABELS)


# SQL statements of the same results, for checks.

FILL_MISSING_TEXT_SQL = "SELECT DISTINCT comment_id, coalesce(comment_text, '_NAN_') AS text FROM test_comments"

UNION_TRAIN_TEST_SQL = f"""WITH {_sql.CLEAN_TRAIN_CTE}, {_sql.TEST_CTE}
SELECT 'train' AS split, comment_id, comment_text FROM clean_train
UNION ALL SELECT 'test' AS split, comment_id, comment_text FROM test"""

SPLIT_WORDS_SQL = f"""WITH {_sql.TEST_CTE}
SELECT comment_id, {_sql.split_words_sql('comment_text')} AS tokens FROM test"""

REGEX_TOKENS_SQL = f"""WITH {_sql.TEST_CTE}
SELECT comment_id, {_sql.regex_tokens_sql('comment_text')} AS tokens FROM test"""

KEEP_LETTERS_SQL = f"""WITH {_sql.TEST_CTE}
SELECT comment_id, regexp_replace(comment_text, '[^a-zA-Z ?!]', '', 'g') AS text FROM test"""

DROP_URL_TOKENS_SQL = f"""WITH {_sql.TEST_CTE}
SELECT comment_id, {_sql.url_free_tokens_sql('comment_text')} AS tokens FROM test"""

REMOVE_STOPWORDS_SQL = f"""WITH {_sql.TEST_CTE}
SELECT comment_id, {_sql.stop_filter_sql(_sql.split_words_sql('comment_text'))} AS tokens FROM test"""

WORD_NGRAMS_SQL = f"""WITH {_sql.TEST_CTE},
kept AS (SELECT comment_id, {_sql.stop_filter_sql(_sql.regex_tokens_sql('comment_text'))} AS t FROM test)
SELECT comment_id,
       CASE WHEN t IS NOT NULL
            THEN list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))
       END AS grams
FROM kept"""

REPLACE_SLANG_TOKENS_SQL = f"""WITH {_sql.TEST_CTE},
rules AS (SELECT pattern, arg_max(replacement, rule_no) AS replacement
          FROM slang_rules WHERE kind = 'token' GROUP BY pattern),
tok AS (SELECT comment_id, comment_text, {_sql.url_free_tokens_sql('comment_text')} AS toks FROM test),
exploded AS (SELECT comment_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM tok),
joined AS (SELECT e.comment_id, e.pos, coalesce(r.replacement, e.tok) AS w
           FROM exploded e LEFT JOIN rules r ON r.pattern = e.tok),
agg AS (SELECT comment_id, string_agg(w, ' ' ORDER BY pos) AS text FROM joined GROUP BY comment_id)
SELECT tok.comment_id, CASE WHEN tok.comment_text IS NULL THEN NULL ELSE coalesce(agg.text, '') END AS text
FROM tok LEFT JOIN agg USING (comment_id)"""

COMMENT_POLARITY_SQL = f"""WITH {_sql.TEST_CTE},
exploded AS (SELECT comment_id, unnest({_sql.regex_tokens_sql('comment_text')}) AS word FROM test),
matched AS (SELECT e.comment_id, avg(l.polarity) AS p, count(l.polarity) AS n
            FROM exploded e JOIN polarity_lexicon l USING (word) GROUP BY e.comment_id)
SELECT test.comment_id, coalesce(matched.p, 0.0) AS polarity, coalesce(matched.n, 0) AS matched
FROM test LEFT JOIN matched USING (comment_id)"""

POLARITY_TOKEN_SQL = f"""WITH t0 AS (SELECT DISTINCT comment_id, coalesce(comment_text, 'unknown') AS text FROM test_comments),
exploded AS (SELECT comment_id, unnest({_sql.regex_tokens_sql('text')}) AS word FROM t0),
matched AS (SELECT e.comment_id, avg(l.polarity) AS p FROM exploded e JOIN polarity_lexicon l USING (word)
            GROUP BY e.comment_id),
b AS (SELECT t0.comment_id, t0.text, CAST(trunc(coalesce(matched.p, 0.0) * 10.0) AS INTEGER) AS b
      FROM t0 LEFT JOIN matched USING (comment_id))
SELECT comment_id, text || ' polarity'
       || CASE WHEN b < 0 THEN 'negative' WHEN b = 0 THEN 'neutral' ELSE 'positive' END
       || ['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten'][abs(b) + 1]
       AS text
FROM b"""

LEMMATIZE_COMMENTS_SQL = f"""WITH {_sql.TEST_CTE},
tag AS (SELECT token, min(tag) AS tag FROM token_tags GROUP BY token),
pos AS (SELECT token, CASE WHEN starts_with(tag, 'NN') THEN 'n' WHEN starts_with(tag, 'VB') THEN 'v'
                           WHEN starts_with(tag, 'JJ') THEN 'a' WHEN starts_with(tag, 'R') THEN 'r' END AS pos
        FROM tag),
lem AS (SELECT p.token, min(l.lemma) AS lemma FROM pos p JOIN lemma_forms l ON l.token = p.token AND l.pos = p.pos
        GROUP BY p.token),
words AS (SELECT comment_id, comment_text, list_filter(string_split(lower(comment_text), ' '), lambda w: w <> '') AS ws
          FROM test),
exploded AS (SELECT comment_id, unnest(ws) AS w, generate_subscripts(ws, 1) AS i FROM words),
agg AS (SELECT e.comment_id, string_agg(coalesce(lem.lemma, e.w), ' ' ORDER BY e.i) AS text
        FROM exploded e LEFT JOIN lem ON lem.token = e.w GROUP BY e.comment_id)
SELECT words.comment_id, CASE WHEN comment_text IS NULL THEN NULL ELSE coalesce(agg.text, '') END AS text
FROM words LEFT JOIN agg USING (comment_id)"""
