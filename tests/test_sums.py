"""Sums of vectors over tasks."""

import numpy as np

from labelflow.operators.sums import PIECE, vector_sum


def test_whole_numbers_add_up_exactly(spark):
    size = PIECE + 1_000

    def of_task(batches):
        numbers = [n for batch in batches for n in batch.column("id").to_pylist()]
        return sum(map(drawn, numbers)) if numbers else None

    def drawn(number):
        return np.random.default_rng(number).integers(0, 1_000, size)

    # Some tasks have no rows and add nothing.
    found = vector_sum(spark.range(0, 7, 1, 9), of_task, size)
    assert (found == sum(map(drawn, range(7)))).all()
