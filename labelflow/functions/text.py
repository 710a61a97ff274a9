"""Text functions over string and array<string> Columns.

All of them are built-in Spark expressions (JVM side, inside whole-stage
code generation) except ``fold_accents``, which needs Unicode normalisation
that Spark SQL lacks and runs as an Arrow-batched pandas UDF.

Character classes follow Unicode: a word character is a letter (``\\p{L}``),
a number (``\\p{N}``) or an underscore, so ``café`` stays whole, and Java's
regex engine treats a character above U+FFFF (an emoji) as one character.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.functions.stopwords import ENGLISH_STOP_WORDS

WORD_CHAR = r"[\p{L}\p{N}_]"
# White space as Python's str.isspace() sees it.
SPACE_CHAR = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
NON_SPACE_CHAR = r"[^\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# Characters the word splitter turns into spaces: ASCII punctuation except the
# apostrophe, plus tab and newline (a carriage return is kept).
WORD_FILTERS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_missing(col, placeholder: str = "_NAN_") -> Column:
    """Null text to a placeholder; only null counts as missing."""
    return F.coalesce(_c(col), F.lit(placeholder))


def split_words(col, filters: str = WORD_FILTERS) -> Column:
    """Lower-case, turn filter characters into spaces, split on spaces, drop empties."""
    spaced = F.translate(F.lower(_c(col)), filters, " " * len(filters))
    return F.filter(F.split(spaced, " "), lambda t: t != "")


def regex_tokens(col, min_len: int = 2) -> Column:
    """Lower-cased maximal runs of word characters of at least ``min_len``."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(f"{WORD_CHAR}{{{min_len},}}"), 0)


def keep_letters(col) -> Column:
    """Delete every character except ASCII letters, space, '?' and '!'."""
    return F.regexp_replace(_c(col), r"[^a-zA-Z ?!]", "")


def whitespace_tokens(col) -> Column:
    """Lower-case and split on runs of space, tab, newline and carriage return."""
    return F.filter(F.split(F.lower(_c(col)), r"[ \t\n\r]+"), lambda t: t != "")


def drop_url_tokens(col) -> Column:
    """Whitespace tokens without the ones starting with 'http' or 'www'."""
    return F.filter(
        whitespace_tokens(col),
        lambda t: ~(t.startswith("http") | t.startswith("www")))


# Clitics split off the word they end; 'n't' takes the n with it (don't -> do n't).
_CLITIC_END = rf"(?!{WORD_CHAR})"
TREEBANK_PATTERN = (
    rf"{WORD_CHAR}+?(?=n't{_CLITIC_END})"
    rf"|(?<={WORD_CHAR})n't{_CLITIC_END}"
    rf"|(?<={WORD_CHAR})'(?:s|re|ve|ll|d|m){_CLITIC_END}"
    rf"|{WORD_CHAR}+"
    rf"|{NON_SPACE_CHAR}"
)


def treebank_tokens(col) -> Column:
    """Lower-case word, punctuation and clitic tokens, left to right."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(TREEBANK_PATTERN), 0)


def remove_stopwords(tokens, words: list[str] | None = None) -> Column:
    """Drop stop words, keeping order and repeats (unlike ``array_except``)."""
    words = ENGLISH_STOP_WORDS if words is None else words
    return F.filter(_c(tokens), lambda t: ~t.isin(*words))


def _joined_slices(tokens: Column, n: int) -> Column:
    """Every run of ``n`` adjacent tokens joined by a space, in order."""
    count = F.size(tokens) - (n - 1)
    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, n), " "))
    ).otherwise(F.array().cast("array<string>"))


def word_ngrams(tokens, n_max: int = 2) -> Column:
    """All 1-grams in order, then all 2-grams (adjacent tokens joined by a space), ..."""
    t = _c(tokens)
    return F.concat(t, *[_joined_slices(t, n) for n in range(2, n_max + 1)])


def collapse_whitespace(col) -> Column:
    """Runs of two or more white-space characters become one space."""
    return F.regexp_replace(_c(col), SPACE_CHAR + "{2,}", " ")


def char_text(col) -> Column:
    """The text lower-cased with white-space runs collapsed: what character n-grams read."""
    return collapse_whitespace(F.lower(_c(col)))


def char_ngrams(chars, n_min: int = 2, n_max: int = 6) -> Column:
    """Character n-grams of a ``char_text`` column, across word boundaries, in position order.

    One regex pass per length: a zero-width lookahead captures the ``n``
    characters at every position, so overlapping grams come out without a
    per-gram lambda.  A gram may not start on the low half of a surrogate
    pair, so a character above U+FFFF (an emoji) counts as one character.
    Null text gives null.
    """
    c = _c(chars)
    levels = [F.regexp_extract_all(c, F.lit(f"(?s)(?=([^\\x{{DC00}}-\\x{{DFFF}}].{{{n - 1}}}))"), 1)
              for n in range(n_min, n_max + 1)]
    return F.concat(*levels)


def _fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")


@F.pandas_udf(T.StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """NFKD decomposition with combining marks (Mn) removed; 'ß' stays."""
    return texts.map(_fold, na_action="ignore")
