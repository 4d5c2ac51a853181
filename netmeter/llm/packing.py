"""Pack tokenized documents into training sequences of a fixed length.

The plan is made on the numbers of pieces of each length, not on the pieces, so
it costs the same for a thousand documents and for a billion.  The pieces then
take the planned places by their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netmeter.llm.common import kept
from netmeter.llm.tokens import encoder

#: A run of planned places: pieces of ``length`` with ranks from ``rank`` on fill ``sequences``
#: sequences from ``sequence`` on, ``each`` of them side by side from ``offset`` on.
PLAN = ["length", "rank", "sequences", "each", "sequence", "offset"]

#: About so many shares of pieces are counted apart, so that their numbers fit into every task.
SHARES = 100_000

#: So many pieces at most leave a task in one frame; a whole batch with its tokens takes tens of megabytes several times over.
FRAME_PIECES = 500

#: So many pieces of text are remembered with their tokens.  Each process keeps them also while it works on other steps.
REMEMBERED = 400_000


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths; rows of :data:`PLAN` ordered by length and rank.

    Sequences with the same room left are handled together: the longest pieces not yet placed fill those
    with the least sufficient room, as many side by side as fit, until none is left.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of sequences (first, number)
    rooms: list[int] = []
    runs, used = [], 0

    def put_back(left: int, first: int, number: int) -> None:
        if left and number:
            if not room[left]:
                insort(rooms, left)
            room[left].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, number = room[left].pop()
                if not room[left]:
                    rooms.pop(at)
            else:
                left, first, number = capacity, used, -(-waiting // (capacity // length))
                used += number
            each = min(left // length, waiting)
            full = min(number, waiting // each)
            runs.append((length, rank, full, each, first, capacity - left))
            put_back(left - each * length, first, full)
            rank, waiting = rank + full * each, waiting - full * each
            if waiting and full < number:  # fewer pieces than one more sequence could take
                runs.append((length, rank, 1, waiting, first + full, capacity - left))
                put_back(left - waiting * length, first + full, 1)
                rank, waiting, full = rank + waiting, 0, full + 1
            put_back(left, first + full, number - full)
    return np.array(runs, np.int64).reshape(-1, len(PLAN))


def places(runs: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given their lengths and their ranks within the length."""
    key = runs[:, 0] << 42 | runs[:, 1]
    order = np.argsort(key)
    run = runs[order[np.searchsorted(key[order], length << 42 | rank, "right") - 1]]
    within = rank - run[:, 1]
    return run[:, 4] + within // run[:, 3], run[:, 5] + within % run[:, 3] * length


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, capacity: int, compressed: bool = False) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut where they exceed ``capacity``.

    All pieces but a document's first are full.  Returns ``id``, ``piece``, ``start`` (the document's tokens before the
    piece), ``length`` and ``tokens`` (little-endian unsigned 32-bit, in a Zstandard frame if ``compressed``).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer, REMEMBERED).encode, np.array([end_id], "<u4").tobytes()
        stored = zstandard.ZstdCompressor(level=1).compress if compressed else bytes
        for batch in batches:
            out = []
            for doc, tokens in zip(batch["id"], encode(batch["text"]), strict=True):
                tokens += end
                total = len(tokens) // 4
                cuts = [0, *range(total % capacity or min(total, capacity), total + 1, capacity)]
                out += [(doc, k, a, b - a, stored(tokens[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                if len(out) >= FRAME_PIECES:
                    yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "tokens"])
                    out = []
            yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "tokens"])

    return rows.mapInPandas(cut, "id long, piece int, start long, length long, tokens binary")


def pack(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int = 0, capacity: int = 2048, share_pieces: int = 1000
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, leaving little room unused.

    Returns the rows of :func:`pieces` with ``sequence_id`` and ``offset``, the piece's place in its sequence; places
    are gapless.  Null and empty texts are an end token alone.  Documents that repeat are packed as often as they occur.

    Pieces of full length have a sequence of their own and are not ranked.  All others are ranked in shares of
    about ``share_pieces`` pieces of one length, since one length may hold a large part of the table.  In tables of
    over :data:`SHARES` times as many pieces the shares are larger instead of more.
    """
    cut = kept(pieces(docs, id_col, text_col, tokenizer, end_id, capacity, compressed=True).withColumn("row", F.monotonically_increasing_id()))
    counts = {length: number for length, number in cut.groupBy("length").count().collect() if length < capacity}
    runs = plan(counts, capacity)
    share_pieces = max(share_pieces, sum(counts.values()) // SHARES)
    shares = np.zeros(capacity + 1, np.int64)
    shares[list(counts)] = [-(-number // share_pieces) for number in counts.values()]
    # Only lengths with several shares are counted again.
    many = [length for length in counts if shares[length] > 1]
    of_length = F.element_at(F.create_map(*(F.lit(value) for length in many for value in (length, int(shares[length])))), F.col("length")) if many else F.lit(1)
    share = F.coalesce(F.pmod(F.xxhash64("row"), of_length), F.lit(0)).cast("int")
    cut = cut.withColumn("share", share)
    first = np.cumsum(shares) - shares
    before = np.zeros(shares.sum() + 1, np.int64)
    if many:
        for length, at, number in cut.where(F.col("length").isin(many)).groupBy("length", "share").count().collect():
            before[first[length] + at] = number
        for length in many:
            own = slice(first[length], first[length] + shares[length])
            before[own] = before[own].cumsum() - before[own]
    shared = docs.sparkSession.sparkContext.broadcast((runs, first, before))
    used = int((runs[:, 4] + runs[:, 2]).max(initial=0))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, first, before = shared.value
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in (whole.iloc[at : at + FRAME_PIECES] for whole in batches for at in range(0, len(whole), FRAME_PIECES)):
            length, full = batch["length"].to_numpy(), batch["rank"].to_numpy() == 0
            sequence, offset = used + batch["row"].to_numpy(), np.zeros(len(batch), np.int64)
            rank = before[first[length] + batch["share"].to_numpy()] + batch["rank"].to_numpy() - 1
            sequence[~full], offset[~full] = places(runs, length[~full], rank[~full])
            yield batch.drop(columns=["row", "share", "rank"]).assign(tokens=batch["tokens"].map(unpack), sequence_id=sequence, offset=offset)

    by_row = Window.partitionBy("length", "share").orderBy("row")
    ranked = cut.where(F.col("length") < capacity).withColumn("rank", F.row_number().over(by_row).cast("long"))
    ranked = ranked.unionAll(cut.where(F.col("length") == capacity).withColumn("rank", F.lit(0).cast("long")))
    return ranked.mapInPandas(place, "id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")
