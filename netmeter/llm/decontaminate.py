"""Find passages of test items in training documents, edited copies included."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SEED_WORDS = 3
#: Unrelated texts do not reach this alignment score by chance, however long the item.
SURE_SCORE = 20
#: A phrase that many texts have can reach a lower score than this, so shorter items have to match in full.
PHRASE_SCORE = 8


def lower(text: str) -> str:
    """Lower case with every character at its place, also where lower case would take two characters."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman local alignment of two word sequences: the best score and where it ends in ``passage``.

    An equal word scores 1, a changed, missing or added one -1.
    """
    steps = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


class Items:
    """Test items as numbered words, with an index of their word n-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.ids, self.words = [], []
        for item, text in items:
            self.ids.append(item)
            self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(lower(text or ""))], np.int64))
        self.seeds: dict[int, list[tuple[int, int]]] = {}
        self.keys = np.unique(np.concatenate([self.grams(words) for words in self.words] or [np.empty(0, np.int64)]))

    def grams(self, words: np.ndarray) -> np.ndarray:
        base = len(self.numbers) + 1
        return (words[:-2] * base + words[1:-1]) * base + words[2:] if len(words) >= SEED_WORDS else np.empty(0, np.int64)

    def numbered(self, text: str) -> np.ndarray:
        """The words of a text; those that no item has are 0."""
        return np.fromiter(map(self.numbers.get, WORD.findall(lower(text)), repeat(0)), np.int64)

    def found(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Positions at which an n-gram of ``keys`` (sorted) begins."""
        if len(words) < SEED_WORDS or not len(keys):
            return np.empty(0, np.int64)
        at = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0) & (words[2:] > 0))
        grams = self.grams(words)[at]
        return at[keys[np.minimum(np.searchsorted(keys, grams), len(keys) - 1)] == grams]

    def choose(self, counts: dict[int, int], spacing: int) -> None:
        """Take the rarest of every ``spacing`` neighbouring n-grams as a seed.

        However frequent a passage is in the corpus, each stretch of it keeps a seed.
        """
        seeds = defaultdict(set)
        for item, words in enumerate(self.words):
            grams = self.grams(words).tolist()
            for start in range(max(1, len(grams) - spacing + 1) if grams else 0):
                near = range(start, min(start + spacing, len(grams)))
                at = min(near, key=lambda k: (counts.get(grams[k], 0), grams[k], k))
                seeds[grams[at]].add((item, at))
        self.seeds = {key: sorted(places) for key, places in seeds.items()}
        self.keys = np.array(sorted(seeds), np.int64)


def least_score(words: int, min_share: float) -> float:
    """The alignment score from which on a passage counts as a copy of an item of so many words."""
    return min(words, max(PHRASE_SCORE, min(min_share * words, SURE_SCORE)))


def matches(items: Items, text: str, min_share: float) -> Iterator[tuple[int, float, int, int]]:
    """The best alignment with each item that reaches its :func:`least_score`: item, score, first and last word."""
    words = items.numbered(text)
    windows = defaultdict(list)
    for place in items.found(words, items.keys):
        for item, at in items.seeds[int(items.grams(words[place : place + SEED_WORDS])[0])]:
            length = len(items.words[item])
            low, high = max(0, place - at - length // 2), min(len(words), place - at + length + length // 2)
            if windows[item] and low <= windows[item][-1][1]:
                windows[item][-1][1] = max(high, windows[item][-1][1])
            else:
                windows[item].append([low, high])
    for item, places in windows.items():
        own, best = items.words[item], (0.0, 0, 0)
        least = least_score(len(own), min_share)
        for low, high in places:
            passage = words[low:high]
            if np.isin(own, passage).sum() < least:
                continue  # no alignment can score more than the words in common
            score, end = align(own, passage)
            if score >= least and score / len(own) > best[0]:
                _, back = align(own[::-1], passage[:end][::-1])
                best = (score / len(own), low + end - back, low + end - 1)
        if best[0]:
            yield items.ids[item], *best


def contaminated(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    items: DataFrame,
    item_id_col: str,
    item_text_col: str,
    min_share: float = 0.5,
    spacing: int = 4,
    block_items: int = 20_000,
) -> DataFrame:
    """Documents that hold a test item, an edited copy or a long excerpt of one.

    Returns a row for each document and item that match: ``id``, ``item_id``,
    ``score`` (alignment score as a share of the item's words, 1 for a full
    copy) and ``start``, ``end`` (code points of the passage in the document).
    Case, punctuation and white space do not matter.  Items of up to ``PHRASE_SCORE`` words have to occur word for word.  Null and empty texts match
    nothing, nor do items of fewer than three words; items that repeat match under each of their ids.

    The items are the query set: they pass through in blocks of ``block_items``, each
    compared with all documents, so the memory for them is bounded.  For a block,
    one pass counts its word triples in the corpus and a second looks for
    the rare ones and aligns the text around them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    stream = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col)).toLocalIterator()
    found = None
    while (block := [tuple(row) for row in islice(stream, block_items)]) or found is None:
        part = _block(rows, Items(block), min_share, spacing)
        found = part if found is None else found.unionAll(part)
    return found


def _block(rows: DataFrame, items: Items, min_share: float, spacing: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    plain = context.broadcast(items)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = plain.value
        totals = np.zeros(len(items.keys), np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = items.numbered(text)
                grams = items.grams(words)[items.found(words, items.keys)]
                np.add.at(totals, np.searchsorted(items.keys, grams), 1)
        yield pd.DataFrame({"gram": items.keys[totals > 0], "times": totals[totals > 0]})

    counts = rows.select("text").mapInPandas(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    items.choose({row["gram"]: row["times"] for row in counts.toLocalIterator()}, spacing)
    seeded = context.broadcast(items)

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = seeded.value
        for batch in batches:
            found = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                if hits := list(matches(items, text, min_share)):
                    spans = [word.span() for word in WORD.finditer(lower(text))]
                    found += [(doc, item, score, spans[first][0], spans[last][1]) for item, score, first, last in hits]
            yield pd.DataFrame(found, columns=["id", "item_id", "score", "start", "end"])

    return rows.mapInPandas(search, "id long, item_id long, score double, start long, end long")
