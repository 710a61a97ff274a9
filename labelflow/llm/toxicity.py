"""Toxic documents by multiple-instance learning over their sentences.

Only documents are labelled, not sentences.  Each sentence gets a logistic score
from its words and their beginnings (which also cover unseen endings), and a
document is toxic with the noisy-or of its sentences: 1 - product of (1 - score).
The weights that make the document labels likeliest then point out the sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.labelled import fold, labelled_sample
from labelflow.llm.words import NOT_ALPHANUMERIC, Block, blocks, look_up, mix, words_of
from labelflow.operators.logistic import minimise

#: Labelled documents that a classifier learns from, about.
SAMPLE = 20_000
#: Lengths in bytes of the word beginnings that are features, beside whole words.
HEADS = (4, 5, 6)
#: A feature must occur in so many toxic documents of the sample, and be so many
#: times as frequent there as in the others.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 4.0

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


def _instances(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes and their sentence; each sentence's row and first byte."""
    words = words_of(block, NOT_ALPHANUMERIC)
    if not len(words.hashes):
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none
    rows = words.rows
    stops = np.searchsorted(np.flatnonzero(_STOPS[block.data]), words.starts)
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows) != 0) | (np.diff(stops) != 0)
    sentence = np.cumsum(new) - 1
    features, of = [words.hashes], [sentence]
    for length in HEADS:
        heads = words.heads(length)
        some = np.flatnonzero(heads)
        features.append(mix(heads[some] + np.uint64(length)))
        of.append(sentence[some])
    return np.concatenate(features), np.concatenate(of), rows[new], words.starts[new]


@dataclass(frozen=True)
class SentenceToxicity:
    """Weights of features (sorted hashes) and the intercept of every sentence."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame,
            label: str = "toxic") -> SentenceToxicity:
        """Learns from about ``SAMPLE`` documents whose ``label`` is 1 (toxic) or 0.

        Without toxic documents no word counts and every sentence scores near 0.
        """
        sample = labelled_sample(documents, labels, label, SAMPLE)

        def distinct(batches):
            for batch in batches:
                for block in blocks(batch.column("text")):
                    feature, of, rows, _ = _instances(block)
                    pairs = np.unique(np.rec.fromarrays([rows[of], feature], names="row,feature"))
                    toxic = batch.column("label").to_numpy()[block.first_row + pairs.row]
                    found, at = np.unique(pairs.feature, return_inverse=True)
                    yield pa.record_batch([
                        pa.array(found.view(np.int64)),
                        pa.array(np.bincount(at, toxic, len(found)).astype(np.int64)),
                        pa.array(np.bincount(at, minlength=len(found)))],
                        ["feature", "toxic", "documents"])

        totals = sample.agg(F.sum("label"), F.count("label")).first()
        toxic, clean = (totals[0] or 0), totals[1] - (totals[0] or 0)
        share = F.col("toxic") / max(toxic, 1)
        chosen = (sample.mapInArrow(distinct, "feature long, toxic long, documents long")
                  .groupBy("feature").agg(F.sum("toxic").alias("toxic"),
                                          F.sum("documents").alias("documents"))
                  .where((F.col("toxic") >= LEAST_DOCUMENTS) & (share >= LEAST_RATIO * (
                      F.col("documents") - F.col("toxic")) / max(clean, 1))))
        features = np.sort(chosen.select("feature").toPandas()["feature"].to_numpy(np.int64)
                           .view(np.uint64))

        def bags(batches):
            for batch in batches:
                for block in blocks(batch.column("text")):
                    feature, of, rows, _ = _instances(block)
                    at, known = look_up(features, feature)
                    order = np.argsort(rows[of[known]], kind="stable")
                    ends = np.searchsorted(rows[of[known]][order], np.arange(block.rows + 1))
                    ends = pa.array(ends, pa.int32())
                    yield pa.record_batch([
                        batch.column("draw").slice(block.first_row, block.rows),
                        batch.column("label").slice(block.first_row, block.rows),
                        pa.array(np.bincount(rows, minlength=block.rows)),
                        pa.ListArray.from_arrays(ends, pa.array(at[known][order])),
                        pa.ListArray.from_arrays(ends, pa.array(of[known][order]))],
                        ["draw", "label", "sentences", "at", "sentence"])

        rows = sample.mapInArrow(bags, "draw long, label int, sentences long, at array<long>, "
                                 "sentence array<long>").toPandas()
        rows = rows.sort_values(["draw", "sentences"])
        return cls(features, *_fit_noisy_or(
            len(features), rows["label"].to_numpy(float), rows["sentences"].to_numpy(float),
            rows["at"].tolist(), rows["sentence"].tolist()))

    def _sentences(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, first byte and log-odds of each sentence."""
        feature, of, rows, starts = _instances(block)
        at, known = look_up(self.features, feature)
        odds = np.bincount(of[known], self.weights[at[known]], len(rows)) + self.intercept
        return rows, starts, odds

    def judge(self, text: str, least: float = 0.3) -> Column:
        """A struct of a text's ``score``, from 0 to 1, and its ``offending`` sentences.

        Those are the sentences whose own score is at least ``least``, in order.
        A text without words, or null, scores 0.
        """
        def judge(texts: pa.Array) -> pa.Array:
            scores, offending = [], []
            for block in blocks(texts):
                rows, starts, odds = self._sentences(block)
                safe = np.bincount(rows, np.logaddexp(0, odds), block.rows)
                scores.append(-np.expm1(-safe))
                found: list[list[dict]] = [[] for _ in range(block.rows)]
                own = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
                for i in np.flatnonzero(own >= least):
                    last = i + 1 == len(rows) or rows[i + 1] != rows[i]
                    end = block.offsets[rows[i] + 1] if last else starts[i + 1]
                    sentence = block.data[starts[i]:end].tobytes().decode("utf-8", "replace")
                    found[rows[i]].append({"sentence": sentence.strip(), "score": own[i]})
                offending += found
            kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
            scores = np.concatenate(scores) if scores else np.empty(0)
            return pa.StructArray.from_arrays([pa.array(scores, pa.float64()),
                                               pa.array(offending, kind)], ["score", "offending"])

        return F.arrow_udf(judge, "score double, offending array<struct<sentence string, "
                           "score double>>")(text)


def _fit_noisy_or(size: int, labels: np.ndarray, sentences: np.ndarray, at: list, of: list,
                  tolerance: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept that make the document labels likeliest.

    ``at`` has the features of each document, ``of`` the sentence of each; other
    sentences have the intercept as their log-odds.  The fit ends when the gradient is
    no longer than ``tolerance``.
    """
    row = np.repeat(np.arange(len(labels)), [len(x) for x in at])
    feature = np.concatenate([*at, np.empty(0, np.int64)]).astype(np.int64)
    sentence = np.concatenate([*of, np.empty(0, np.int64)]).astype(np.int64)
    pairs = np.column_stack([row, sentence])
    bags, bag = np.unique(pairs, axis=0, return_inverse=True)
    bag, row_of_bag = bag.ravel(), bags[:, 0].astype(np.int64)
    plain = sentences - np.bincount(row_of_bag, minlength=len(labels))
    worded = sentences > 0  # a text without words always scores 0
    toxic = worded & (labels == 1)

    def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
        odds = np.bincount(bag, theta[feature], len(bags)) + theta[-1]
        hidden = (np.bincount(row_of_bag, np.logaddexp(0, odds), len(labels))
                  + plain * np.logaddexp(0, theta[-1]))
        # Loss: hidden for clean documents, -log(1 - exp(-hidden)) for toxic ones.
        safe = np.clip(hidden, 1e-300, 500)
        value = np.where(toxic, -np.log(-np.expm1(-safe)), hidden * worded).sum()
        slope = np.where(toxic, -1 / np.expm1(safe), 1.0)
        pull = slope[row_of_bag] * np.exp(-np.logaddexp(0, -odds))
        gradient = np.append(
            np.bincount(feature, pull[bag], size) + 0.01 * theta[:-1],
            pull.sum() + (slope * plain).sum() * np.exp(-np.logaddexp(0, -theta[-1])))
        return value + 0.005 * theta[:-1] @ theta[:-1], gradient

    theta = minimise(loss, np.append(np.full(size, 1.0), -8.0), tolerance)
    return theta[:-1], float(theta[-1])


def drop_toxic(documents: DataFrame, model: SentenceToxicity, least: float = 0.3) -> DataFrame:
    """The documents whose toxicity score is below ``least``, columns unchanged.

    Null and empty texts have no sentences, score 0 and stay.
    """
    return documents.where(model.judge("text")["score"] < least)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from three quarters of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 4) != 2)
    model = SentenceToxicity.fit(documents, labels)
    judged = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                              model.judge("text").alias("judged"))
    return judged.select("doc_id", "held_out", F.col("judged.score").alias("score"),
                         F.when(F.col("judged.score") >= 0.3, 1).otherwise(0).alias("predicted"),
                         F.col("judged.offending").alias("offending"))
