"""Pack tokenized documents into windows of a fixed length, best fit first, with next to no padding.

Every task packs the documents it reads, in blocks of bounded size, so no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.llm.tokens import encoder

#: Windows of one task are numbered from its own multiple of this on.
TASK_WINDOWS = 1 << 40


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.number = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out a window with the least room that ``length`` fits in, with that room."""
        node = self.size + length
        while not self.number[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.number[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.number[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``, which is in decreasing order and exceeds ``capacity`` nowhere."""
    open_windows, windows = OpenWindows(capacity), []
    for at, length in enumerate(lengths):
        window, room = open_windows.tightest(length) or (len(windows), capacity)
        if window == len(windows):
            windows.append([])
        windows[window].append(at)
        if room > length:
            open_windows.add(room - length, window)
    return windows


def packed(parts: list[tuple[int, int, int, int]], capacity: int, spare: int) -> Iterator[list[tuple[int, int, int, int]]]:
    """Windows over ``parts`` (position of the document, start, length, and its own order), as lists of such parts.

    Windows with over ``spare`` tokens of room are laid end to end and cut anew into full
    windows.  What is left in the end is cut at powers of two, which need no padding.
    """
    parts = sorted(parts, key=lambda part: (-part[2], part[3], part[1]))
    loose: list[tuple[int, int, int, int]] = []
    for window in best_fit([part[2] for part in parts], capacity):
        filled = sum(parts[at][2] for at in window)
        if capacity - filled <= spare or not filled & (filled - 1):
            yield [parts[at] for at in window]
        else:
            loose += [parts[at] for at in window]
    left = sum(part[2] for part in loose)
    while left:
        room = min(capacity, 1 << left.bit_length() - 1)
        left -= room
        window = []
        while room:
            doc, start, length, order = loose.pop()
            taken = min(room, length)
            window.append((doc, start, taken, order))
            room -= taken
            if length > taken:
                loose.append((doc, start + taken, length - taken, order))
        yield window


def pack_windows(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, capacity: int = 2048, block_windows: int = 4096
) -> DataFrame:
    """Pack documents into windows of at most ``capacity`` tokens.

    Returns a row for each piece of a document: ``id``, ``start`` (the document's tokens before
    it), ``length``, ``tokens`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    (the window) and ``offset`` (the place in it).  Windows have no gaps, and each token is in one piece.

    Documents longer than a window are first cut into full windows.  What remains of them and all
    shorter documents go, the longest first, into the open window that they fill best; few of them are
    cut.  Null and empty texts are an end token alone, and repeated documents are packed as often as they occur.
    A task holds ``block_windows`` windows at most.  The windows depend on the order in which the
    rows are read, so ``docs`` has to come from stored files or a checkpoint for a repeated task to build them again.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() * TASK_WINDOWS
        block: list[tuple[int | None, bytes]] = []
        rest: list[tuple[int, int, int, int]] = []
        held = 0

        def placed(windows: Iterable[list[tuple[int, int, int, int]]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for at, start, length, _ in window:
                    doc, tokens = block[at]
                    out.append((doc, start, length, tokens[4 * start : 4 * (start + length)], len(tokens) // 4, sequence, offset))
                    offset += length
                sequence += 1
            frame = pd.DataFrame(out, columns=["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            return frame.astype({"id": "Int64"})

        full: list[list[tuple[int, int, int, int]]] = []
        for batch in batches:
            for doc, tokens in zip(batch["id"], encode(batch["text"]), strict=True):
                tokens += end
                total, at = len(tokens) // 4, len(block)
                block.append((None if pd.isna(doc) else int(doc), tokens))
                full += [[(at, start, capacity, at)] for start in range(0, total - capacity + 1, capacity)]
                if left := total % capacity:
                    rest.append((at, total - left, left, at))
                held += total
                if held >= block_windows * capacity:
                    yield placed([*full, *packed(rest, capacity, capacity // 128)])
                    block, rest, full, held = [], [], [], 0
        if block:
            yield placed([*full, *packed(rest, capacity, capacity // 128)])

    return rows.mapInPandas(
        pack, "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
