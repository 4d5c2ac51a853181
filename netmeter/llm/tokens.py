"""Encode texts with a tokenizer file, each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

#: Runs of white space, and all white space but the space and the line break.
SPACES = ["  ", " \n", "\n ", "\n\n", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]
#: Letters that no tokenizer splits or joins with what follows.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of such letters, with what may stand before it in place of a space, and the punctuation that ends it.
PLAIN = re.compile(rf"([\r\n]?)([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")
#: Stands before the first word of a text, which has neither a space nor a line break before it.
FIRST = "\r"
#: Pieces encoded in one call.
BATCH = 100


class TextEncoder:
    """Token ids of whole texts, as the tokenizer itself gives them.

    The tokenizer files used here never join characters across a space or line break that
    stands alone, so a text may be cut there.  The pieces recur, and their ids are
    remembered: most of a text is looked up instead of encoded again.  New words of plain
    letters go straight to the tokenizer's model, all others through the whole tokenizer.
    Texts with runs of white space, or other white space than these two, are encoded whole.
    At most ``most`` pieces are remembered.  Half of the places are for pieces that came back after a while, which are
    kept for good; most pieces never recur, and those not seen for longest are forgotten first.
    """

    def __init__(self, path: str, most: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # ``known`` holds the pieces of ``lasting`` and newer ones, ``older`` what it held before newer ones were last forgotten.
        self.most, self.known, self.older, self.lasting = most, {}, {}, {}
        self.ends: dict[str, bytes] = {"": b""}
        self.line_break = self._encode(["\n"])[0]
        letters = [chr(code) for code in range(256) if re.match(f"[{LETTERS}]", chr(code))]
        self.letters = {ord(letter): self._prepared(letter) for letter in letters}
        self.space = self._prepared(" ")
        probe = "One, two 3\nit's (four).\nFive, six. Seven"
        if next(self.encode([probe])) != self._encode([probe])[0]:
            raise ValueError(f"{path}: this tokenizer joins characters across white space")

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts = (texts[at : at + BATCH] for at in range(0, len(texts), BATCH))  # small enough for the processor's cache
        encoded = (self.tokenizer.encode_batch_fast(part, add_special_tokens=False) for part in parts)
        return [array("I", one.ids).tobytes() for part in encoded for one in part]

    def _prepared(self, text: str) -> str:
        """What the tokenizer gives its model for a text without white space inside."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        texts = iter(texts)
        while some := list(islice(texts, 200)):
            cut = [None if text and any(space in text for space in SPACES) else (FIRST + (text or "").replace("\n", " \n")).split(" ") for text in some]
            found = [[] if pieces is None else list(map(self.known.get, pieces)) for pieces in cut]
            gaps = [[at for at, known in enumerate(ids) if known is None] for ids in found]
            new = self._learn({pieces[at] for pieces, missing in zip(cut, gaps, strict=True) for at in missing})
            for text, pieces, ids, missing in zip(some, cut, found, gaps, strict=True):
                if pieces is None:
                    yield self._encode([text])[0]
                    continue
                for at in missing:
                    ids[at] = new[pieces[at]]
                yield b"".join(ids)

    def _learn(self, missing: set[str]) -> dict[str, bytes]:
        """The ids of pieces that are not among those known, which from now on they are."""
        new = {piece: self.older[piece] for piece in missing if piece in self.older}
        if len(self.lasting) + len(new) <= self.most // 2:
            self.lasting.update(new)
        rest = []
        for piece in missing - new.keys():
            ids = self._plain(*plain.groups()) if (plain := PLAIN.fullmatch(piece)) else None
            if ids is None:
                rest.append(piece)
            else:
                new[piece] = ids
        texts = [piece[1:] if piece[:1] == FIRST else piece if piece[:1] == "\n" else " " + piece for piece in rest]
        new.update(zip(rest, self._encode(texts), strict=True))
        if len(self.known) - len(self.lasting) + len(new) > (self.most - len(self.lasting)) // 2:
            self.known, self.older = dict(self.lasting), self.known
        self.known.update(new)
        return new

    def _plain(self, before: str, word: str, end: str) -> bytes:
        ids = self.known.get(word) if end and not before else None
        if ids is None:
            given = word.translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(given if before else self.space + given)]).tobytes()
        if end not in self.ends:
            self.ends[end] = self._encode([end])[0]
        return (self.line_break if before == "\n" else b"") + ids + self.ends[end]


@lru_cache(maxsize=1)
def encoder(path: str, most: int = 800_000) -> TextEncoder:
    """The encoder of this process, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, most)
