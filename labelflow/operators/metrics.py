"""Evaluation aggregates over long score rows ``(group..., score, y)``.

Exact AUC needs, for every positive, the number of negatives scoring
below it.  Instead of one running window per label (one task per label),
scores are cut into value buckets: each bucket's negatives are counted,
bucket offsets come from a small table, and the running count runs inside
each bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-12


def _bucket(score: Column, lo: Column, hi: Column, buckets: int) -> Column:
    width = hi - lo
    raw = F.when(width > 0, F.floor((score - lo) / width * F.lit(buckets))).otherwise(F.lit(0))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def _with_bounds(df: DataFrame, group: list[str], score: str) -> DataFrame:
    bounds = df.groupBy(*group).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    return df.join(F.broadcast(bounds), group)


def tally(rows: DataFrame, group: list[str], score: str = "score", y: str = "y") -> DataFrame:
    """Per distinct score of a group, its rows with label 1 (``_pos``) and with label 0 (``_neg``)."""
    return rows.groupBy(*group, score).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col(y) == 1, 0).otherwise(1)).cast("double").alias("_neg"))


def with_counts_below(tallies: DataFrame, group: list[str], score: str = "score",
                      few_groups: bool = True) -> DataFrame:
    """Adds ``_pos_below`` and ``_neg_below``: a group's rows per label with a lower score.

    ``_b`` numbers buckets that never decrease as the score rises: counting runs inside a
    bucket, and the sums of the buckets before it are added.  These sums are broadcast
    only for ``few_groups``.
    """
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    counts = ("_pos", "_neg")
    sizes = tallies.groupBy(*group, "_b").agg(*[F.sum(c).alias(c) for c in counts])
    offsets = sizes.select(*group, "_b", *[
        F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(f"_off{c}") for c in counts])
    joined = tallies.join(F.broadcast(offsets) if few_groups else offsets, [*group, "_b"])
    return joined.select(*tallies.columns, *[
        (F.col(f"_off{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0.0))).alias(f"{c}_below")
        for c in counts])


def ordered_pairs() -> Column:
    """Twice the pairs of a label 1 above a label 0 in a table of `with_counts_below`, ties once."""
    return F.sum(F.col("_pos") * (F.lit(2.0) * F.col("_neg_below") + F.col("_neg")))


def score_counts(df: DataFrame, group: list[str], score: str = "score", y: str = "y",
                 buckets: int = 4096) -> DataFrame:
    """`with_counts_below` of every group; rows with a null score or label are ignored.

    Log-odds bounds keep scores crowded near 0 or 1 from piling into one bucket (one task).
    """
    rows = df.where(F.col(score).isNotNull() & F.col(y).isNotNull())
    odds = tally(rows, group, score, y).withColumn("_lo_odds", log_odds(F.col(score)))
    tagged = _with_bounds(odds, group, "_lo_odds").withColumn(
        "_b", _bucket(F.col("_lo_odds"), F.col("_lo"), F.col("_hi"), buckets))
    return with_counts_below(tagged, group, score)


def roc_auc(df: DataFrame, group: list[str], score: str = "score", y: str = "y",
            buckets: int = 4096) -> DataFrame:
    """Exact ROC AUC per group: P(positive > negative) with ties counting one half.

    Null when a group has only one class.  Rows with a null score or label
    are ignored.
    """
    sums = score_counts(df, group, score, y, buckets).groupBy(*group).agg(
        ordered_pairs().alias("_num"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return sums.select(*group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                      F.col("_num") / (F.lit(2.0) * F.col("_p") * F.col("_n"))).alias("auc"))


def best_cutoffs(df: DataFrame, group: list[str], score: str = "score", y: str = "y") -> DataFrame:
    """Per group, the score from which on a row should be flagged for the highest F1, and that F1.

    Of equally good scores the highest counts.  Groups without a label 1 have no row.
    """
    counts = score_counts(df, group, score, y)
    totals = counts.groupBy(*group).agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    hits = F.col("_p") - F.col("_pos_below")
    flagged = hits + F.col("_n") - F.col("_neg_below")
    rated = counts.join(F.broadcast(totals.where("_p > 0")), group).select(*group, F.struct(
        (F.lit(2.0) * hits / (flagged + F.col("_p"))).alias("f1"), F.col(score).alias("cutoff")).alias("_r"))
    return rated.groupBy(*group).agg(F.max("_r").alias("_r")).select(*group, "_r.cutoff", "_r.f1")


def score_bucket(df: DataFrame, score: str = "score", buckets: int = 4096) -> Column:
    """Buckets for `with_counts_below` over all scores of ``df``, the same ones for every group."""
    odds = log_odds(F.col(score))
    lo, hi = df.agg(F.min(odds), F.max(odds)).first()
    return _bucket(odds, F.lit(lo).cast("double"), F.lit(hi).cast("double"), buckets)


def log_odds(p: Column, eps: float = 1e-15) -> Column:
    """log(p / (1 - p)) of a probability clipped to [eps, 1 - eps]: monotone, spreads both tails."""
    q = clipped(p, eps)
    return F.log(q) - F.log(F.lit(1.0) - q)


def binned_roc_auc(df: DataFrame, group: list[str], score: str = "score", y: str = "y",
                   bins: int = 65_536) -> DataFrame:
    """Approximate AUC of probability scores from a bounded number of bins per group.

    Bins are equal-width on the log-odds scale between each group's lowest
    and highest score, so scores crowded near 0 or 1 still spread over many
    bins.  Pairs inside one bin count one half: the error is at most the
    share of positive-negative pairs with distinct scores that share a bin.
    The binned table has at most ``bins`` rows per group whatever the data
    volume; the result is deterministic.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(y).isNotNull()).withColumn(
        "_lo_odds", log_odds(F.col(score)))
    rows = _with_bounds(rows, group, "_lo_odds")
    binned = rows.withColumn("_b", _bucket(F.col("_lo_odds"), F.col("_lo"), F.col("_hi"), bins)).groupBy(
        *group, "_b").agg(F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
                          F.sum(F.when(F.col(y) == 1, 0).otherwise(1)).cast("double").alias("_neg"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    below = binned.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    sums = below.groupBy(*group).agg(
        F.sum(F.col("_pos") * (F.lit(2.0) * F.col("_below") + F.col("_neg"))).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return sums.select(*group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                      F.col("_num") / (F.lit(2.0) * F.col("_p") * F.col("_n"))).alias("auc"))


def clipped(p: Column, eps: float = EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss(df: DataFrame, group: list[str], score: str = "score", y: str = "y",
             eps: float = EPS) -> DataFrame:
    """Mean binary cross-entropy per group, scores clipped to [eps, 1 - eps].

    Rows without a score or label do not count; a group of only such rows has a null loss.
    """
    p = clipped(F.col(score), eps)
    yy = F.col(y).cast("double")
    known = F.col(score).isNotNull() & F.col(y).isNotNull()
    loss = -(yy * F.log(p) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - p))
    return df.groupBy(*group).agg(F.avg(F.when(known, loss)).alias("log_loss"))


def correct(score: str = "score", y: str = "y", threshold: float = 0.5) -> Column:
    return (F.col(score) > threshold) == (F.col(y) == 1)


def binary_accuracy(df: DataFrame, group: list[str], score: str = "score", y: str = "y",
                    threshold: float = 0.5) -> DataFrame:
    """Share of correct cells; a score equal to the threshold predicts 0."""
    return df.groupBy(*group).agg(F.avg(correct(score, y, threshold).cast("double")).alias("accuracy"))


def subset_error(df: DataFrame, group: list[str], row_key: str, score: str = "score", y: str = "y",
                 threshold: float = 0.5) -> DataFrame:
    """Share of rows with at least one wrongly predicted label."""
    per_row = df.groupBy(*group, row_key).agg(F.bool_or(~correct(score, y, threshold)).alias("_wrong"))
    return per_row.groupBy(*group).agg(F.avg(F.col("_wrong").cast("double")).alias("error"))


def with_mean_row(df: DataFrame, group: list[str], label: str, value: str, mean_label: str = "mean") -> DataFrame:
    """Adds, per ``group``, a row whose label is 'mean' holding the mean of the non-null values."""
    means = df.groupBy(*group).agg(F.avg(value).alias(value)).withColumn(label, F.lit(mean_label))
    return df.unionByName(means.select(*df.columns))


def select_epoch(history: DataFrame, group: list[str], epoch: str = "epoch", loss: str = "loss",
                 patience: int = 5) -> DataFrame:
    """Early stopping over a loss history, per group.

    Epochs are read in order; reading stops after ``patience`` epochs in a
    row with no loss strictly below the best so far.  Returns best_epoch
    (the earliest lowest loss among read epochs), best_loss and last_epoch.
    """
    order = Window.partitionBy(*group).orderBy(epoch)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    h = history.withColumn("_prev_best", F.min(loss).over(before))
    h = h.withColumn("_improved", F.col("_prev_best").isNull() | (F.col(loss) < F.col("_prev_best")))
    h = h.withColumn("_last_gain", F.max(F.when(F.col("_improved"), F.col(epoch))).over(upto))
    h = h.withColumn("_stop", (F.col(epoch) - F.col("_last_gain")) >= patience)
    stops = h.groupBy(*group).agg(
        F.min(F.when(F.col("_stop"), F.col(epoch))).alias("_stop_at"), F.max(epoch).alias("_max"))
    read = h.join(stops, group).where(F.col(epoch) <= F.coalesce(F.col("_stop_at"), F.col("_max")))
    return read.groupBy(*group).agg(
        F.min_by(F.col(epoch), F.struct(F.col(loss), F.col(epoch))).cast("int").alias("best_epoch"),
        F.min(loss).alias("best_loss"), F.max(epoch).cast("int").alias("last_epoch"))
