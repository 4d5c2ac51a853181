"""Compare the rows of each bucket with each other, in cells of bounded size.

Hash-based searches put similar rows into the same bucket.  A bucket can hold a
large part of the table, so its rows are dealt into chunks and each pair of
chunks forms a cell of its own: no task ever holds more than two chunks of one
bucket, and every pair of rows still meets in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that name a cell: the bucket, and its two chunks.
CELL = ["bucket", "low_chunk", "high_chunk"]


def cells(rows: DataFrame, row_id: str, chunk_rows: int = 1024) -> DataFrame:
    """Deal ``rows`` (with a column ``bucket``) into cells, sorted by cell.

    Rows that are alone in their bucket meet nobody and are left out.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    chunks = F.ceil(F.col("rows") / chunk_rows).cast("int")
    dealt = (
        rows.join(sizes, "bucket")
        .withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(row_id), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("low_chunk", F.least("chunk", "other"))
        .withColumn("high_chunk", F.greatest("chunk", "other"))
        .drop("rows", "chunks", "other")
    )
    return dealt.repartition(*CELL).sortWithinPartitions(*CELL)


def whole_cells(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches that end where a cell ends, each with the cell number of its rows."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        number = _numbers(batch)
        cut = int(np.searchsorted(number, number[-1])) if len(number) else 0
        rest = batch.iloc[cut:]
        if cut:
            yield batch.iloc[:cut], number[:cut]
    if rest is not None and len(rest):
        yield rest, _numbers(rest)


def _numbers(batch: pd.DataFrame) -> np.ndarray:
    new = np.zeros(len(batch), bool)
    for name in CELL:
        values = batch[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def pairs(batch: pd.DataFrame, number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of row positions that have to be compared, in arrays of bounded size."""
    chunk = batch["chunk"].to_numpy()
    within = batch["low_chunk"].to_numpy() == batch["high_chunk"].to_numpy()
    left, step = np.arange(len(batch)), 0
    while len(left):
        step += 1
        left = left[: np.searchsorted(left, len(batch) - step)]
        left = left[number[left] == number[left + step]]
        meet = left[within[left] | (chunk[left] != chunk[left + step])]
        if len(meet):
            yield meet, meet + step


class Links:
    """Links between the rows of a batch, kept as one tree for each group of linked rows."""

    def __init__(self, rows: int, most: int = 1_000_000):
        self.root, self.most, self.waiting, self.count = np.arange(rows), most, [], 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.waiting.append((left, right))
        self.count += len(left)
        if self.count > self.most:
            self.joined()

    def joined(self) -> np.ndarray:
        """For each row the first row of its group."""
        if self.waiting:
            left, right = (np.concatenate(side) for side in zip(*self.waiting, strict=True))
            root = self.root
            while len(left):
                a, b = root[left], root[right]
                apart = a != b
                left, right, a, b = left[apart], right[apart], a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
            self.root, self.waiting, self.count = root, [], 0
        return self.root
