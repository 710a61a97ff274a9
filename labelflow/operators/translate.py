"""Round trips of texts through a translator that the caller supplies.

The translator is a function ``(texts, target language) -> texts`` that runs inside tasks.
It may return None for a text, or raise; neither costs any other text its translation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import materialize

Translator = Callable[[list[str], str], list[str | None]]


def translated(translator: Translator, texts: list[str], target: str) -> list[str | None]:
    """All texts in one call or, if that fails, each on its own; None for those that still fail."""
    if not texts:
        return []
    try:
        found = list(translator(texts, target))
        if len(found) == len(texts):
            return found
    except Exception:
        pass
    if len(texts) == 1:
        return [None]
    return [translated(translator, [text], target)[0] for text in texts]


def round_trips(df: DataFrame, text_col: str, pivots: list[str], translator: Translator,
                source: str = "en", batch: int = 64) -> DataFrame:
    """Each row once per pivot, its text translated there and back to ``source``.

    ``translated`` is false, and the text the original, where either way failed or the text
    is null.  Each distinct text is translated once per pivot, ``batch`` texts a call; the
    results are written, so a lost executor costs only the calls of its unfinished tasks.
    """
    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                texts = rows.column("_source").slice(start, batch).to_pylist()
                for pivot in pivots:
                    there = translated(translator, texts, pivot)
                    back = iter(translated(translator, [t for t in there if t is not None], source))
                    yield pa.record_batch(
                        [pa.array(texts, pa.string()), pa.array([pivot] * len(texts)),
                         pa.array([None if t is None else next(back) for t in there], pa.string())],
                        ["_source", "pivot", "_result"])

    distinct = df.select(F.col(text_col).alias("_source")).where("_source is not null").distinct()
    results = materialize(df.sparkSession, distinct.mapInArrow(
        both_ways, "_source string, pivot string, _result string"), "translations")
    rows = df.withColumn("pivot", F.explode(F.array(*[F.lit(p) for p in pivots]))).withColumn(
        "_source", F.col(text_col))
    joined = rows.join(results, ["_source", "pivot"], "left")
    return joined.withColumn("translated", F.col("_result").isNotNull()).withColumn(
        text_col, F.coalesce("_result", text_col)).drop("_source", "_result")
