"""Count the tokens of a unigram tokenizer without producing them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: What an unknown character costs more than the least likely piece.
UNKNOWN_PENALTY = 10.0
CUT = "\0"


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without its control symbols."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not model.is_control(i)]


class UnigramCounter:
    """Number of pieces in the best segmentation of a text.

    Text is cut before every space, and each word is segmented on its own.  An
    Aho-Corasick automaton lists the pieces that end at a position, the longest
    first, and the best score and the number of pieces on the way to it are carried
    forward.  Of equal scores the one with the longest last piece stays, as in
    the tokenizer.  A character without a piece of its own counts as its bytes
    if the vocabulary has all byte pieces; else a run of them counts once.
    ``most`` bounds the distinct words whose counts are remembered.
    """

    def __init__(self, pieces: list[tuple[str, float]], most: int = 500_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        names = {piece for piece, _ in pieces}
        self.characters = {piece for piece in names if len(piece) == 1}
        self.bytes = all(f"<0x{byte:02X}>" in names for byte in range(256))
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.lines = self.bytes and not any("\n" in piece or CUT in piece for piece in names)
        self.most, self.known = most, {}

    def word(self, word: str) -> int:
        """Pieces in the best segmentation of one word."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best, count, unknown = [0.0], [0], [False]
        for end, (character, pieces) in enumerate(zip(word, ends, strict=True)):
            top, number, open_ = None, 0, False
            for length, score in pieces:
                score += best[end + 1 - length]
                if top is None or score > top:
                    top, number = score, count[end + 1 - length] + 1
            if character not in self.characters:
                score = self.unknown + best[end]
                if top is None or score > top:
                    more = len(character.encode("utf-8", "replace")) if self.bytes else int(not unknown[end])
                    top, number, open_ = score, count[end] + more, True
            best.append(top)
            count.append(number)
            unknown.append(open_)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; null and empty ones have none."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        text = text if text[0] == SPACE else SPACE + text
        if CUT in text or not self.lines:
            words = re.split(f"(?={SPACE})", text)
        else:  # a line break is a byte between two words
            words = text.replace(SPACE, CUT + SPACE).replace("\n", "\0\n\0").split(CUT)
        known = self.known
        missing = {word for word in words if word not in known}
        if len(known) + len(missing) > self.most:
            known.clear()
            missing = set(words)
        for word in missing:
            known[word] = self.word(word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def counter(path: str) -> UnigramCounter:
    """The counter of this process, kept from task to task."""
    return UnigramCounter(vocabulary(path))


def count_tokens(docs: DataFrame, id_col: str, text_col: str, model: str) -> DataFrame:
    """``id`` and ``n_tokens`` of every whole text, with the pieces and scores of the model file read as a unigram vocabulary."""

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(model).count
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_tokens": [count(text) for text in batch["text"]]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, "id long, n_tokens long")
