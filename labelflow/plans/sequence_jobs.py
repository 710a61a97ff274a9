"""Word-vector model jobs: cleaned and encoded comments, pooled vectors, per-label networks.

The recurrent networks of the original pipelines are single-machine
trainers; here a comment is summarised by the mean and maximum of its
word vectors (pooling, padding skipped), and per-label classifiers train
on those 100 values with MLlib.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow import LABELS
from labelflow.functions import text
from labelflow.operators import blend, enrich, metrics, splits
from labelflow.operators import vectors as vec
from labelflow.operators.logistic import fit_logistic, with_sparse
from labelflow.operators.networks import (Network, network_rows, network_scores, save_networks,
                                          train_best)
from labelflow.operators import vocab
from labelflow.plans.common import test_distinct, train_clean, with_doc_order, doc_bucket, doc_order
from labelflow.plans.model_jobs import _long_scores, _report, _submission
from labelflow.session import materialize, source_output
from labelflow.sources.corpus import ID, TEXT
from labelflow.sources.tables import read_table

DIM = 50
log = logging.getLogger(__name__)


def _docs(train: DataFrame, test: DataFrame | None) -> DataFrame:
    parts = train.select(F.lit(0).alias("part"), ID, TEXT, "_words")
    if test is not None:
        parts = parts.unionByName(test.select(F.lit(1).alias("part"), ID, TEXT, "_words"))
    return with_doc_order(parts)


def _pooled(df: DataFrame, words: DataFrame, matrix: DataFrame, maxlen: int | None) -> DataFrame:
    seqs = vocab.encode_tokens(df, ID, "_words", words, max_id=words.count() + 1)
    if maxlen:
        first = F.greatest(F.size("ids") - maxlen, F.lit(0)) + 1
        seqs = seqs.select(ID, F.slice("ids", first, F.lit(maxlen)).alias("ids"))
    return vec.pool_vectors(seqs, ID, "ids", matrix, DIM).select(
        ID, array_to_vector("features").alias("features"))


def sequence_vector_scoring(spark: SparkSession, data_dir: str, num_words: int = 30_000,
                            maxlen: int = 100, seed: int = 2018) -> DataFrame:
    """Clean, encode, pad and pool comments with word vectors; a logistic model per label.

    Cleaning: URL tokens dropped, slang token rules applied, only letters,
    '?' and '!' kept, then split into words.  5% of train is held out and
    the validation AUC per label is reported.
    """
    job = "sequence_vector_scoring"
    mapping = enrich.token_rule_map(read_table(spark, data_dir, "slang_rules"))

    def cleaned(df):
        filled = text.fill_missing(TEXT, "_NAN_")
        joined = F.array_join(enrich.replace_tokens(text.drop_url_tokens(filled), mapping), " ")
        return df.withColumn("_words", text.split_words(text.keep_letters(joined)))

    train = cleaned(train_clean(spark, data_dir))
    test = cleaned(test_distinct(spark, data_dir))
    words = vocab.frequency_vocab(_docs(train, test), "_words", doc_order(), num_words).cache()
    matrix = vec.align_vectors_zero(words, vec.clean_vectors(read_table(spark, data_dir, "word_vectors"), DIM), DIM)
    split = splits.holdout_split(train.select(ID), ID, 0.05, seed)
    train_feat = materialize(spark, _pooled(train, words, matrix, maxlen).join(
        train.select(ID, *LABELS), ID).join(split, ID), "seq-train")
    test_feat = materialize(spark, _pooled(test, words, matrix, maxlen), "seq-test")
    fit_part = train_feat.where(~F.col("is_validation"))
    valid_part = train_feat.where(F.col("is_validation"))
    fitted = fit_logistic(fit_part, {c: c for c in LABELS}, 2 * DIM)
    valid_scores = fitted.scores(valid_part, [ID])
    _report(spark, data_dir, metrics.roc_auc(_long_scores(valid_scores, valid_part), ["label"]), job, "validation_auc")
    return _submission(spark, data_dir, fitted.scores(test_feat, [ID]), job)


#: Hidden units of the small networks, and the size of their steps.
NETWORK_HIDDEN, NETWORK_RATE = 16, 0.01


def fold_ensemble_scoring(spark: SparkSession, data_dir: str, k: int = 10, maxlen: int = 500,
                          exponent: float = 1.4, seed: int = 42, patience: int = 5) -> DataFrame:
    """Ten contiguous-fold networks on pooled vectors; geometric mean of their scores ^ 1.4.

    Tokens are treebank tokens numbered by first appearance over train and
    test; vectors are pruned to corpus words plus an unknown (zeros) and an
    end (-1) row; sequences keep the first 500 ids.
    Each fold's network stops early on its held-out fold; every fold's
    model and test scores are saved, partitioned by fold.
    """
    job = "fold_ensemble_scoring"
    train = train_clean(spark, data_dir).withColumn("_words", text.treebank_tokens(TEXT))
    test = test_distinct(spark, data_dir).withColumn("_words", text.treebank_tokens(TEXT))
    docs = _docs(train, test)
    words = vocab.first_seen_vocab(docs, "_words", doc_order(), doc_bucket())
    pruned = materialize(spark, vec.prune_vectors(words, vec.clean_vectors(
        read_table(spark, data_dir, "word_vectors"), DIM)), "fold-matrix")
    m = pruned.count()
    matrix = vec.add_sentinels(pruned, DIM)

    def pooled(df):
        seqs = vocab.encode_tokens(df, ID, "_words", pruned, word="token", token_id="row_id",
                                   unknown_id=F.lit(m).cast("bigint"), bounded_vocab=False)
        seqs = seqs.select(ID, F.slice(F.col("ids").cast("array<bigint>"), 1, maxlen).alias("ids"))
        return vec.pool_vectors(seqs, ID, "ids", matrix, DIM, key="row_id", bounded=False).select(ID, array_to_vector("features").alias("features"))

    folds = splits.contiguous_folds(train.select(ID), ID, k)
    train_feat = materialize(spark, pooled(train).join(train.select(ID, *LABELS), ID).join(folds, ID), "fold-train")
    test_feat = materialize(spark, pooled(test), "fold-test")
    rows = with_sparse(train_feat)
    names = [f"{f}-{c}" for f in range(k) for c in LABELS]

    def judge(networks):
        """Minus each fold's mean log loss over its own comments and all labels."""
        scored = network_scores(rows, networks, names, ["fold", *LABELS])
        cells = [F.struct(F.coalesce(*[F.when(F.col("fold") == f, F.col(f"{f}-{c}")) for f in range(k)])
                          .alias("score"), F.col(c).alias("y")) for c in LABELS]
        long = scored.select("fold", F.explode(F.array(*cells)).alias("c")).select("fold", "c.*")
        found = {r.fold: -r.log_loss for r in metrics.log_loss(long, ["fold"]).collect()}
        return [found.get(f) for f in range(k)]

    data = network_rows(rows, [F.when(F.col("fold") != f, F.col(c)) for f in range(k) for c in LABELS], ID)
    start = [Network.fresh([2 * DIM, NETWORK_HIDDEN, len(LABELS)], seed + f) for f in range(k)]
    fitted, history = train_best(data, start, judge, patience, rate=NETWORK_RATE)
    save_networks(spark, {f"fold {f}": n for f, n in enumerate(fitted)},
                  source_output(spark, job, data_dir, "models"))
    _report(spark, data_dir, spark.createDataFrame(
        [(f, e, -mark) for f, marks in enumerate(history) for e, mark in enumerate(marks, 1) if mark is not None],
        "fold int, epoch int, validation_log_loss double"), job, "fold_validation_loss")
    scored = network_scores(with_sparse(test_feat), fitted, names, [ID])
    per_fold = scored.select(ID, F.explode(F.array(*[
        F.struct(F.lit(f).alias("fold"), *[F.col(f"{f}-{c}").alias(c) for c in LABELS])
        for f in range(k)])).alias("s")).select("s.fold", ID, *[f"s.{c}" for c in LABELS])
    path = source_output(spark, job, data_dir, "fold_scores")
    per_fold.write.mode("overwrite").partitionBy("fold").parquet(path)
    saved = spark.read.parquet(path)
    combined = blend.side_by_side(saved.withColumn("model", F.concat(F.lit("f"), F.col("fold"))),
                                  [f"f{f}" for f in range(k)])
    out = combined.select(ID, *[F.pow(blend.geometric_mean([f"f{f}" for f in range(k)], c),
                                      F.lit(exponent)).alias(c) for c in LABELS])
    return _submission(spark, data_dir, out, job)


def early_stopped_fit(spark: SparkSession, data_dir: str, num_words: int = 30_000, seed: int = 2018,
                      patience: int = 5) -> DataFrame:
    """Per label, a network trained epoch by epoch on pooled word vectors of clean train.

    Keeps the epoch with the lowest validation log loss (patience 5, the
    earliest best wins ties) and saves its model.  One row per (label, epoch read) with its
    validation loss, the chosen epoch and whether this row is it.
    """
    train = train_clean(spark, data_dir).withColumn("_words", text.split_words(TEXT))
    words = vocab.frequency_vocab(_docs(train, None), "_words", doc_order(), num_words).cache()
    matrix = vec.align_vectors_zero(words, vec.clean_vectors(read_table(spark, data_dir, "word_vectors"), DIM), DIM)
    split = splits.holdout_split(train.select(ID), ID, 0.05, seed)
    feat = with_sparse(materialize(spark, _pooled(train, words, matrix, None).join(
        train.select(ID, *LABELS), ID).join(split, ID), "early-train"))
    valid = feat.where(F.col("is_validation"))

    def judge(networks):
        names = [f"p_{c}" for c in LABELS]
        cells = [F.struct(F.lit(c).alias("label"), F.col(f"p_{c}").alias("score"), F.col(c).alias("y"))
                 for c in LABELS]
        long = network_scores(valid, networks, names, LABELS).select(F.explode(F.array(*cells)).alias("c"))
        found = {r.label: -r.log_loss for r in metrics.log_loss(long.select("c.*"), ["label"]).collect()}
        return [found.get(c) for c in LABELS]

    data = network_rows(feat.where(~F.col("is_validation")), [F.col(c) for c in LABELS], ID)
    start = [Network.fresh([2 * DIM, NETWORK_HIDDEN, 1], seed + k) for k in range(len(LABELS))]
    fitted, history = train_best(data, start, judge, patience, rate=NETWORK_RATE)
    save_networks(spark, dict(zip(LABELS, fitted)), source_output(spark, "early_stopped_fit", data_dir))
    rows = []
    for label, marks in zip(LABELS, history):
        losses = [(e, -mark) for e, mark in enumerate(marks, 1) if mark is not None]
        best = min(losses, key=lambda h: (h[1], h[0]), default=(None,))[0]
        rows += [(label, e, loss, best, e == best) for e, loss in losses]
    return spark.createDataFrame(
        rows, "label string, epoch int, validation_log_loss double, best_epoch int, is_best boolean")


def score_sequences_batch(spark: SparkSession, data_dir: str, num_words: int = 30_000,
                          maxlen: int = 100, batch_size: int = 1024) -> DataFrame:
    """Batch inference over padded id sequences with a network trained beforehand.

    The network is an embedding bag: each label's logit is a bias plus the
    sum of per-word weights over the distinct words of the sequence.  Its
    weights come from a logistic model per label fitted on bag-of-words
    features of clean train; inference runs as Arrow batches through
    ``predict_batch_udf``, with the weight table (bounded by the vocabulary
    cap) shipped once per Python worker.
    """
    train = train_clean(spark, data_dir).withColumn("_words", text.split_words(TEXT))
    test = test_distinct(spark, data_dir).withColumn("_words", text.split_words(TEXT))
    words = vocab.frequency_vocab(_docs(train, test), "_words", doc_order(), num_words).cache()
    size = num_words + 1
    train_seqs = vocab.encode_tokens(train, ID, "_words", words, max_id=size)
    bag = vocab.bag_of_words(train_seqs, ID, "ids").select(ID, F.col("token_id").alias("feature"),
                                                          F.lit(1.0).alias("weight"))
    from labelflow.operators import features as feats
    train_vec = feats.assemble_vectors(spark, train.select(ID, *LABELS), ID, bag, size, name="bag-train")
    fitted = fit_logistic(train_vec, {c: c for c in LABELS}, size)
    weights, bias = fitted.weights.T, fitted.intercepts

    def make_predict_fn():
        w, b = weights, bias

        def predict(ids: np.ndarray) -> np.ndarray:
            ids = np.sort(ids.astype(np.int64), axis=1)
            counts = ids != 0  # padding and repeats of a word do not count
            counts[:, 1:] &= np.diff(ids) != 0
            logits = np.einsum("rik,ri->rk", w[ids], counts.astype(float)) + b
            return 1.0 / (1.0 + np.exp(-logits))
        return predict

    infer = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                              batch_size=batch_size, input_tensor_shapes=[[maxlen]])
    seqs = vocab.encode_tokens(test, ID, "_words", words, max_id=size).select(
        ID, vocab.pad_left("ids", maxlen).alias("ids"))
    scored = seqs.select(ID, infer(F.col("ids")).alias("_p"))
    return scored.select(ID, *[F.col("_p")[i].alias(c) for i, c in enumerate(LABELS)])
