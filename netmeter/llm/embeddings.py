"""Near-duplicate embedding vectors by cosine, found with cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.llm import buckets
from netmeter.llm.common import kept
from netmeter.llm.components import connected_components


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotations: sign flips followed by a fast Hadamard transform, once for each row of ``signs``."""
    out = vectors
    for flips in signs:
        out = out * flips
        half = 1
        while half < out.shape[1]:
            out = out.reshape(len(vectors), -1, 2, half)
            out = np.stack((out[:, :, 0] + out[:, :, 1], out[:, :, 0] - out[:, :, 1]), 2).reshape(len(vectors), -1)
            half *= 2
    return out


def bucket_ids(vectors: np.ndarray, tables: int, probes: int, seed: int = 11) -> np.ndarray:
    """The buckets of unit vectors, ``tables`` x ``probes`` for each.

    A cross-polytope hash is the axis, with its sign, nearest to the rotated
    vector.  A table joins two hashes.  The probes after the first replace one
    of the two axes by the next nearest, the closest calls first.
    """
    rows, width = vectors.shape
    size = 1 << max(1, width - 1).bit_length()
    padded = np.zeros((rows, size))
    padded[:, :width] = vectors
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (tables, 2, 3, size))
    out = np.empty((rows, tables, probes), np.int64)
    for table in range(tables):
        axes, sizes = [], []
        for half in range(2):
            turned = rotated(padded, signs[table, half])
            turned /= np.linalg.norm(turned, axis=1, keepdims=True)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
            value = np.take_along_axis(turned, near, 1)
            axes.append(near * 2 + (value < 0))
            sizes.append(np.abs(value))
        options = [(0, 0), *((k, 0) for k in range(1, probes)), *((0, k) for k in range(1, probes))]
        loss = np.stack([sizes[0][:, 0] - sizes[0][:, a] + sizes[1][:, 0] - sizes[1][:, b] for a, b in options], 1)
        ids = np.stack([(axes[0][:, a] * 2 * size + axes[1][:, b]) * tables + table for a, b in options], 1)
        out[:, table] = np.take_along_axis(ids, np.argsort(loss, axis=1, kind="stable")[:, :probes], 1)
    return out.reshape(rows, -1)


def near_duplicates(
    vectors: DataFrame, id_col: str, vector_col: str, min_cosine: float = 0.9, tables: int = 10, probes: int = 2
) -> DataFrame:
    """Group vectors linked by a cosine of ``min_cosine`` or more.

    Returns a row for each vector: ``id``, ``n_links`` (other vectors linked to
    it directly), ``component_id`` (the smallest id it can reach) and ``kept``
    (it is that smallest one).  Vectors that are null, empty, zero, or hold null
    or non-finite components link with nothing, and vectors of different lengths
    never link.  Equal vectors are compared once and counted by their number.

    Each vector lies in ``probes`` buckets of each of ``tables`` hash tables.
    Pairs that share a bucket are verified in double precision.  A pair that
    shares several buckets is counted in the smallest of them only, so links are
    counted without writing out the pairs.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    same = kept(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("weight")))

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                unit = _unit(part["vector"])
                ids = np.sort(bucket_ids(unit, tables, probes) * 65_537 + width, 1)
                yield pd.DataFrame({"first": part["first"], "weight": part["weight"], "vector": part["vector"], "buckets": list(ids)})

    hashes = same.mapInPandas(hashed, "first long, weight long, vector array<double>, buckets array<long>")
    spread = hashes.withColumn("bucket", F.explode("buckets"))

    def linked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole, numbers in buckets.whole_cells(batches):
            for _, at in whole.groupby(whole["vector"].map(len)).indices.items():
                batch, number = whole.iloc[at], numbers[at]
                unit, ids, weight = _unit(batch["vector"]), batch["first"].to_numpy(), batch["weight"].to_numpy()
                shared, here = np.stack(batch["buckets"]), batch["bucket"].to_numpy()
                links, found = np.zeros(len(batch), np.int64), buckets.Links(len(batch))
                for left, right in buckets.pairs(batch, number):
                    near = np.einsum("ij,ij->i", unit[left], unit[right]) >= min_cosine
                    left, right = left[near], right[near]
                    if len(left):
                        common = (shared[left][:, :, None] == shared[right][:, None, :]).any(2)
                        first = shared[left, common.argmax(1)] == here[left]
                        left, right = left[first], right[first]
                        np.add.at(links, left, weight[right])
                        np.add.at(links, right, weight[left])
                        found.add(left, right)
                seen = np.flatnonzero(links)
                yield pd.DataFrame({"a": ids[seen], "b": ids[found.joined()[seen]], "links": links[seen]})

    found = kept(buckets.cells(spread, "first").mapInPandas(linked, "a long, b long, links long"))
    groups = connected_components(found)
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    named = (
        same.join(counts, "first", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.join(named, "vector", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one; scaled first, so that no square overflows or vanishes."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
