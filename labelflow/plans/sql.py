"""Shared pieces of the SQL statements that state what the jobs return.

Each job module keeps, beside its code, a SQL statement over the same
tables (registered as views under their names) that computes the job's
result by a different, straightforward route; tests run both and compare.
The statements use DuckDB's dialect.
"""

from labelflow import LABELS
from labelflow.functions.stopwords import sql_list
from labelflow.functions.text import WORD_FILTERS

LABEL_LIST = ", ".join(LABELS)

# Distinct training rows minus every id that has more than one distinct row.
CLEAN_TRAIN_CTE = f"""clean_train AS (
    SELECT comment_id, any_value(comment_text) AS comment_text,
           {", ".join(f"any_value({c}) AS {c}" for c in LABELS)}
    FROM (SELECT DISTINCT comment_id, comment_text, {LABEL_LIST} FROM train_comments)
    GROUP BY comment_id HAVING count(*) = 1)"""

TEST_CTE = """test AS (SELECT DISTINCT comment_id, comment_text FROM test_comments)"""


def split_words_sql(col: str) -> str:
    filters = WORD_FILTERS.replace("\t", "").replace("\n", "").replace("'", "''")
    spaced = (f"translate(lower({col}), '{filters}' || chr(9) || chr(10), "
              f"repeat(' ', {len(WORD_FILTERS)}))")
    return f"list_filter(string_split({spaced}, ' '), lambda w: w <> '')"


def regex_tokens_sql(col: str, min_len: int = 2) -> str:
    return f"regexp_extract_all(lower({col}), '[\\p{{L}}\\p{{N}}_]{{{min_len},}}')"


def stop_filter_sql(tokens: str) -> str:
    return f"list_filter({tokens}, lambda w: NOT list_contains({sql_list()}, w))"


def url_free_tokens_sql(col: str) -> str:
    return (f"list_filter(regexp_split_to_array(lower({col}), '[ \\t\\n\\r]+'), "
            f"lambda w: w <> '' AND NOT starts_with(w, 'http') AND NOT starts_with(w, 'www'))")


def hash_sql(expr: str) -> str:
    """First 8 hex digits of md5 read as an integer, as ``functions.hashing.seeded_hash``."""
    return f"CAST(('0x' || substr(md5({expr}), 1, 8)) AS BIGINT)"


def labels_long(table: str) -> str:
    """(comment_id, label, value) rows of a wide label table."""
    return f"(SELECT comment_id, label, value FROM {table} UNPIVOT (value FOR label IN ({LABEL_LIST})))"


# Every stored row of both tables as documents, ordered train first, then id, then text (null first).
ALL_DOCS_CTE = """all_docs AS (
    SELECT part, comment_id, comment_text,
           dense_rank() OVER (PARTITION BY part, comment_id ORDER BY comment_text NULLS FIRST) AS text_rank
    FROM (SELECT 0 AS part, comment_id, comment_text FROM train_comments
          UNION ALL SELECT 1 AS part, comment_id, comment_text FROM test_comments))"""

# The 30,000 most frequent split words, ids from 1, ties by first appearance.
FREQUENCY_VOCAB_CTE = f"""{ALL_DOCS_CTE},
doc_words AS (SELECT part, comment_id, text_rank, {split_words_sql('comment_text')} AS ws FROM all_docs),
occurrences AS (SELECT part, comment_id, text_rank, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos
                FROM doc_words),
ranked_occ AS (SELECT word, count(*) OVER (PARTITION BY word) AS cnt,
                      row_number() OVER (PARTITION BY word ORDER BY part, comment_id, text_rank, pos) AS rn,
                      part, comment_id, text_rank, pos
               FROM occurrences),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY cnt DESC, part, comment_id, text_rank, pos) AS INTEGER)
                 AS token_id, word, cnt AS count
          FROM ranked_occ WHERE rn = 1
          ORDER BY cnt DESC, part, comment_id, text_rank, pos LIMIT 30000)"""

# Split words of distinct test comments as frequency-vocabulary ids, order kept.
ENCODED_TEST_CTE = f"""{FREQUENCY_VOCAB_CTE},
test_words AS (SELECT DISTINCT comment_id, comment_text FROM test_comments),
tw AS (SELECT comment_id, {split_words_sql('comment_text')} AS ws FROM test_words),
tw_exploded AS (SELECT comment_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM tw),
tw_ids AS (SELECT e.comment_id, list(v.token_id ORDER BY e.pos) AS ids
           FROM tw_exploded e JOIN vocab v USING (word) GROUP BY e.comment_id),
encoded AS (SELECT test_words.comment_id, coalesce(tw_ids.ids, []::INTEGER[]) AS ids
            FROM test_words LEFT JOIN tw_ids USING (comment_id))"""

# Clean 50-value word vectors: one per word, the greatest vector for repeated words.
CLEAN_VECTORS_CTE = """clean_vectors AS (
    SELECT word, max(vector) AS vector FROM word_vectors WHERE len(vector) = 50 GROUP BY word)"""

# Word TF-IDF terms fitted on every row of both tables (null text is one space).
WORD_TERMS_CTE = f"""docs AS (
    SELECT row_number() OVER () AS doc, {regex_tokens_sql("coalesce(comment_text, ' ')")} AS ts
    FROM (SELECT comment_text FROM train_comments UNION ALL SELECT comment_text FROM test_comments)),
n_docs AS (SELECT count(*) AS n FROM docs),
doc_terms AS (SELECT doc, unnest(ts) AS term FROM docs),
term_stats AS (SELECT term, count(*) AS total, count(DISTINCT doc) AS df FROM doc_terms GROUP BY term),
top_terms AS (SELECT * FROM term_stats ORDER BY total DESC, term LIMIT 10000),
terms AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, total, df,
                 ln((1 + (SELECT n FROM n_docs)) / (1 + df)) + 1 AS idf
          FROM top_terms)"""

WORD_TFIDF_CTE = f"""{WORD_TERMS_CTE},
test_docs AS (SELECT DISTINCT comment_id, comment_text FROM test_comments),
test_terms AS (SELECT comment_id, unnest({regex_tokens_sql('comment_text')}) AS term FROM test_docs),
counted AS (SELECT t.comment_id, t.term, count(*) AS c, any_value(terms.idf) AS idf
            FROM test_terms t JOIN terms USING (term) GROUP BY t.comment_id, t.term),
weighted AS (SELECT comment_id, term, (1 + ln(c)) * idf AS w FROM counted),
word_tfidf AS (SELECT comment_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY comment_id)) AS weight
               FROM weighted)"""
