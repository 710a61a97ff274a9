"""Stacked word + character TF-IDF feature tables for the model jobs.

Terms are fitted once on a chosen set of documents; every labelled or
unlabelled table is then transformed with the same terms and packed into
sparse vectors in one persisted table, which every label's fit reuses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions import text
from labelflow.operators import features as feats
from labelflow.operators import grams
from labelflow.operators.partitioning import spread_by
from labelflow.sources.corpus import ID


@dataclass(frozen=True)
class WordBlock:
    max_features: int
    max_n: int = 1
    stop_words: bool = True
    min_len: int = 2
    sublinear: bool = True


@dataclass(frozen=True)
class CharBlock:
    max_features: int
    min_n: int = 2
    max_n: int = 6
    sublinear: bool = True


def word_tokens(block: WordBlock, col: str = "_text") -> Column:
    tokens = text.regex_tokens(col, block.min_len)
    if block.stop_words:
        tokens = text.remove_stopwords(tokens)
    return text.word_ngrams(tokens, block.max_n) if block.max_n > 1 else tokens


def _with_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_chars", text.char_text("_text"))


class StackedTfidf:
    """Fit word and character blocks on ``fit_docs`` (columns id and ``_text``)."""

    def __init__(self, fit_docs: DataFrame, word: WordBlock | None, char: CharBlock | None):
        self.word = word
        self.char = char
        self.word_terms = (feats.fit_terms(fit_docs, word_tokens(word), word.max_features).cache()
                           if word else None)
        self.char_terms = (grams.fit_grams(fit_docs, text.char_text("_text"), char.max_features,
                                           char.min_n, char.max_n) if char else None)
        self.word_size = self.word_terms.count() if word else 0
        self.char_size = self.char_terms.count() if char else 0

    @property
    def size(self) -> int:
        return self.word_size + self.char_size

    def blocks(self, docs: DataFrame) -> list[tuple[DataFrame, int]]:
        """(tfidf table, index offset) per block of ``docs`` (columns id and ``_text``)."""
        out = []
        if self.word:
            out.append((feats.tfidf(docs, ID, word_tokens(self.word), self.word_terms,
                                    self.word.sublinear), 0))
        if self.char:
            chars = _with_chars(docs.select(ID, "_text"))
            out.append((grams.gram_tfidf(chars, ID, "_chars", self.char_terms, self.char.sublinear,
                                         self.char.min_n, self.char.max_n), self.word_size))
        return out

    def long(self, docs: DataFrame) -> DataFrame:
        """(id, feature, weight) rows of ``docs`` (columns id and ``_text``)."""
        return feats.stack_blocks(self.blocks(docs), ID)

    def vectors(self, spark: SparkSession, docs: DataFrame, keep: list[str], name: str) -> DataFrame:
        """A persisted table of ``keep`` columns plus sparse ``features``.

        Terms never become rows: each text's lists go into its vector.
        """
        blocks, rows = [], spread_by(docs.select(*keep, "_text"), ID)
        if self.word:
            blocks.append((feats.term_weights(self.word_terms, word_tokens(self.word), self.word.sublinear), 0))
        if self.char:
            blocks.append((grams.gram_weights(self.char_terms, text.char_text("_text"), self.char.sublinear,
                                              self.char.min_n, self.char.max_n), self.word_size))
        return feats.assemble_blocks(spark, rows, ID, blocks, self.size, name=name, keep=keep)
