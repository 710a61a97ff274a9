"""Sums of long numpy vectors over all tasks of a table.

Each task turns its rows into one vector and sends it in pieces.  The pieces of one
place are added up as they arrive, each place in one task, and only the finished sum
goes to the driver.  Sums of whole numbers are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Values per piece.
PIECE = 1 << 15


def vector_sum(rows: DataFrame, of: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
               size: int) -> np.ndarray:
    """The sum of the vectors of ``size`` values that ``of`` makes of each task's batches.

    A task for which ``of`` returns None adds nothing.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = of(batches)
        if vector is None:
            return
        vector = np.asarray(vector, np.float64)
        for first in range(0, size, PIECE):
            part = vector[first:first + PIECE]
            yield _piece(first, part)

    total = np.zeros(size)
    schema = "first long, piece binary"
    sums = rows.mapInArrow(pieces, schema).repartition("first").mapInArrow(_added, schema).toArrow()
    for first, piece in zip(sums["first"].to_pylist(), sums["piece"]):
        total[first:first + PIECE] = np.frombuffer(piece.as_buffer())
    return total


def _piece(first: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([first]), pa.array([values.tobytes()], pa.binary())], ["first", "piece"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One piece per place: the sum of all its pieces."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for first, piece in zip(batch.column("first").to_pylist(), batch.column("piece")):
            values = np.frombuffer(piece.as_buffer())
            if first in sums:
                sums[first] += values
            else:
                sums[first] = values.copy()
    return (_piece(first, values) for first, values in sums.items())
