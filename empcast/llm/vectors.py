"""What operators on vectors share: valid rows, exact cosines, and hash cells cut into blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed

#: Vectors of one side that a task compares at a time; larger cells are cut into blocks of this size.
BLOCK_ROWS = 8_000
#: Cells above that size that are sent to every task; with more of them, rows are joined by a shuffle.
BROADCAST_CELLS = 100_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ListArray) -> np.ndarray:
    """Equally long lists as a matrix of unit rows in double precision.

    Rows are scaled by their largest component first, so that no square over- or underflows.
    """
    rows = len(column)
    x = np.asarray(column.flatten(), np.float64).reshape(rows, -1) if rows else np.zeros((0, 1))
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Cosines of the row pairs ``(i, j)``; equal vectors give equal values wherever they stand."""
    parts = [np.sum(a[i[s:s + 100_000]] * b[j[s:s + 100_000]], axis=1) for s in range(0, len(i), 100_000)]
    return np.clip(np.concatenate(parts), -1, 1) if parts else np.zeros(0)


def in_blocks(left: DataFrame, right: DataFrame, cell: list[str], rows: int = BLOCK_ROWS
              ) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with the keys under which every pair of rows of a cell meets exactly once.

    Rows have an ``id``. A cell with many rows on a side is cut into blocks on that side, and the other
    side's rows go to each of them, so no group is larger than a few blocks whatever the cell's size.
    """
    def sizes(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / rows).alias(name)).where(F.col(name) > 1)

    large = checkpointed(sizes(left, "n_left").join(sizes(right, "n_right"), cell, "full"))
    if large.count() <= BROADCAST_CELLS:
        large = F.broadcast(large)

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        count = {n: F.coalesce(F.col(f"n_{n}"), F.lit(1)) for n in (own, other)}
        return (side.join(large, cell, "left")
                .withColumns({f"block_{own}": F.pmod(F.xxhash64("id"), count[own]).cast("int"),
                              f"block_{other}": F.explode(F.sequence(F.lit(0), (count[other] - 1).cast("int")))})
                .drop("n_left", "n_right"))

    return cut(left, "left", "right"), cut(right, "right", "left"), [*cell, "block_left", "block_right"]
