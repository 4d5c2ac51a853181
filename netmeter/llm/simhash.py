"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.llm import buckets
from netmeter.llm.common import kept
from netmeter.llm.components import connected_components

BITS = 64
#: Reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 32, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, words are cut at ASCII white space, and every shingle
    counts as often as it occurs.  A text with fewer words is one shingle; one
    without words, or null, has the fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(itertools.accumulate((len(word) + 1 for word in words), initial=0))
    spans = zip(starts, starts[shingle_words:] or starts[-1:], strict=False)
    digest, set_in, count = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    while len(hashes := np.fromiter((digest(joined[a : b - 1], seed) for a, b in itertools.islice(spans, 1 << 16)), np.uint64)):
        set_in += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(set_in * 2 > count).view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed BIGINT) of every document."""

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": bits.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, "id long, fingerprint long")


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, agreeing: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect the ids whose fingerprints are near each other.

    ``prints`` has one ``id`` for each distinct ``fingerprint``.  The 64 bits are
    cut into ``max_bits + agreeing`` parts, so two fingerprints within
    ``max_bits`` agree in at least ``agreeing`` of them, and each choice of that
    many parts is a bucket.  More agreeing parts mean more copies of each row and smaller
    buckets, for tables of billions of documents.  Within a bucket, a table of distances to
    reference fingerprints discards pairs: by the triangle inequality two
    fingerprints are at least as far apart as their distances to any reference
    differ.  The bits of the pairs left are counted.  Linked rows come out as
    trees, not as all their pairs.
    """
    parts = [part.tolist() for part in np.array_split(np.arange(BITS), max_bits + agreeing)]
    masks = [sum(1 << bit for part in chosen for bit in part) for chosen in itertools.combinations(parts, agreeing)]
    keys = F.array(*(F.xxhash64(F.lit(at), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))) for at, mask in enumerate(masks)))
    rows = prints.select("id", "fingerprint", F.explode(keys).alias("bucket"))

    def links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, number in buckets.whole_cells(batches):
            bits, ids = batch["fingerprint"].to_numpy().view(np.uint64), batch["id"].to_numpy()
            table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
            found = buckets.Links(len(batch))
            for left, right in buckets.pairs(batch, number):
                near = np.abs(table[left] - table[right]).max(1) <= max_bits
                left, right = left[near], right[near]
                near = np.bitwise_count(bits[left] ^ bits[right]) <= max_bits
                if near.any():
                    found.add(left[near], right[near])
            root = found.joined()
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return buckets.cells(rows, "id").mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents that are linked, directly or through others, by near fingerprints.

    Returns a row for each document: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group.  Null and blank texts share
    the fingerprint 0.  Documents with a null id are returned in the group of
    their fingerprint and never name it; other columns are ignored.
    """
    prints = kept(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(linked_fingerprints(first.where("id is not null"), max_bits))
    named = first.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
