"""Compress embedding vectors to short codes: the nearest codebook entry for each part of a vector.

All arithmetic is on integers, so codes and errors do not depend on the order of the rows.
Nearest entries are found with a geometric near-neighbour access tree (GNAT) over the entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.llm.common import kept

#: Larger components would overflow the squared distances.
LARGEST = 1 << 26
#: Relative error that square roots of exact squared distances stay well below.
ROUNDING = 1e-12


class EntryTree:
    """The entries of a codebook below a few split points.

    Every entry belongs to its nearest split point.  For each split point and each group the tree
    keeps the least and the greatest distance between them.  A group is passed over for a
    query whose distance to some split point shows, by the triangle inequality, that
    all its entries are strictly farther away than the best one found.
    """

    def __init__(self, entries: np.ndarray, splits: int = 8):
        self.entries = entries
        self.splits = self._spread(splits)
        apart = squared(entries, entries[self.splits])
        owner = apart.argmin(1)
        self.groups = [np.flatnonzero(owner == split) for split in range(len(self.splits))]
        root = np.sqrt(apart)
        self.low = np.array([root[group].min(0) if len(group) else np.full(len(self.splits), np.inf) for group in self.groups]) * (1 - ROUNDING)
        self.high = np.array([root[group].max(0) if len(group) else np.full(len(self.splits), -np.inf) for group in self.groups]) * (1 + ROUNDING)

    def _spread(self, splits: int) -> np.ndarray:
        """Entries far from each other: each next one is the farthest from those chosen."""
        chosen = [0]
        near = squared(self.entries, self.entries[:1])[:, 0]
        while len(chosen) < splits and near.max() > 0:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, squared(self.entries, self.entries[chosen[-1:]])[:, 0])
        return np.array(chosen)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the nearest entry, the first of several as near, and its squared distance."""
        to_splits = squared(queries, self.entries[self.splits])
        best = to_splits.min(1)
        entry = np.where(to_splits == best[:, None], self.splits, len(self.entries)).min(1)
        root = np.sqrt(to_splits)
        for group, low, high in zip(self.groups, self.low, self.high, strict=True):
            reach = np.sqrt(best)[:, None] * (1 + ROUNDING)
            near = np.flatnonzero(((root * (1 + ROUNDING) + reach >= low) & (root * (1 - ROUNDING) - reach <= high)).all(1))
            if len(near) and len(group):
                distance = squared(queries[near], self.entries[group])
                at = distance.argmin(1)  # the first of equals, and groups are in ascending order
                found, least = group[at], distance[np.arange(len(near)), at]
                closer = (least < best[near]) | ((least == best[near]) & (found < entry[near]))
                best[near[closer]], entry[near[closer]] = least[closer], found[closer]
        return entry, best


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer matrices."""
    out = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(left.T, right.T, strict=True):
        out += (a[:, None] - b) ** 2
    return out


def sound_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is not null or empty and holds finite components only."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & (F.size("vector") > 0))


def _parts(vectors: pd.Series, parts: int, width: int, scale: int) -> np.ndarray:
    """Integer vectors cut into equal parts: one matrix for each part."""
    if (vectors.map(len) != parts * width).any():
        raise ValueError(f"all vectors must have {parts * width} components, as the one with the smallest id")
    scaled = np.floor(np.stack(vectors) * scale)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"vector components must lie within {LARGEST // scale} of zero")
    return scaled.astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)


def train(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray | None:
    """Codebooks for the ``id`` and ``vector`` of ``rows``, as an array of part, entry and component; None without rows.

    They begin as the parts of the vectors with the ``entries`` smallest ids.  Each round assigns all
    vectors and moves each entry to the mean of its parts, rounded down; unused entries stay.
    Components are multiplied by ``scale`` and rounded down first.  Only sums for each entry reach the driver.
    """
    first = rows.orderBy("id", "vector").limit(entries).toPandas()
    if first.empty:
        return None
    width, odd = divmod(len(first["vector"][0]), parts)
    if odd:
        raise ValueError(f"vectors of {len(first['vector'][0])} components cannot be cut into {parts} equal parts")
    books = _parts(first["vector"], parts, width, scale)

    for _ in range(rounds):
        trees = rows.sparkSession.sparkContext.broadcast([EntryTree(book) for book in books])

        def summed(batches: Iterable[pd.DataFrame], trees=trees, shape=books.shape) -> Iterator[pd.DataFrame]:
            sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
            for batch in batches:
                for part, values in enumerate(_parts(batch["vector"], parts, width, scale)):
                    entry, _ = trees.value[part].nearest(values)
                    np.add.at(sums[part], entry, values)
                    counts[part] += np.bincount(entry, minlength=shape[1])
            part, entry = np.nonzero(counts)
            yield pd.DataFrame({"part": part, "entry": entry, "number": counts[part, entry], "sums": list(sums[part, entry])})

        found = rows.select("vector").mapInPandas(summed, "part int, entry int, number long, sums array<long>")
        totals = [F.sum(F.col("sums")[at].cast("decimal(38,0)")).alias(f"s{at}") for at in range(width)]
        books = books.copy()
        for part, entry, number, *sums in found.groupBy("part", "entry").agg(F.sum("number"), *totals).collect():
            books[part, entry] = [int(total) // number for total in sums]
    return books


def encode(rows: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``id``, ``entries`` (the nearest entry for each part) and ``error`` (their squared distances, summed)."""
    parts, _, width = books.shape
    trees = rows.sparkSession.sparkContext.broadcast([EntryTree(book) for book in books])

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tree.nearest(values) for tree, values in zip(trees.value, _parts(batch["vector"], parts, width, scale), strict=True)]
            codes, errors = np.stack([entry for entry, _ in found], 1), sum(error for _, error in found)
            yield pd.DataFrame({"id": batch["id"], "entries": list(codes), "error": errors})

    return rows.mapInPandas(each, "id long, entries array<int>, error long")


def compress(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray | None]:
    """The codes of all sound vectors, as :func:`encode` gives them, and the codebooks to read them with.

    Vectors that are null, empty, or hold null or non-finite components have no code.  All others must have the same
    length, a multiple of ``parts``; else a ``ValueError`` says so.  Equal vectors get equal codes.  A table
    without sound vectors gives no rows and no codebooks.
    """
    rows = kept(sound_vectors(vectors, id_col, vector_col))
    books = train(rows, parts, entries, rounds, scale)
    if books is None:
        return rows.select("id", F.array().cast("array<int>").alias("entries"), F.lit(0).cast("long").alias("error")), None
    return encode(rows, books, scale), books
