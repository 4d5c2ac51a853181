"""Find credentials in texts, also inside encoded and compressed parts."""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which they are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_LENGTH = 6

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\[uUx]([0-9A-Fa-f]+)")
#: Fewer characters hold no secret of any kind.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++(?=[=\"'),;]*+[ \t\r]*+(?:\n|\Z)))*+={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
#: Bytes without such a run, or the same in UTF-16, hold neither a secret nor a further layer.
LEGIBLE = re.compile(rb"[!-~]{6}")
WIDE = re.compile(rb"(?:[ -~]\0){6}|(?:\0[ -~]){6}")
#: Compressed data is unpacked and scanned in pieces of this size, each with the end of the one before.
PIECE, OVERLAP = 1 << 20, 1 << 16


def secrets(text: str) -> Iterator[tuple[int, str, int]]:
    """Start, kind and end of the secrets that stand openly in a text."""
    for match in ASSIGN.finditer(text):
        if len(match[1]) >= ASSIGNED_LENGTH:
            yield match.start(), "assign", match.end()
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            yield match.start(), "access", match.end()
    for match in HEX.finditer(text):
        yield match.start(), "hex", match.end()


@dataclass
class Layer:
    """A decoded text and, for each of its characters, the part of the document that it comes from."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def key(self) -> tuple[bytes, int, int]:
        """Tells layers of other texts or other places apart, without keeping the text."""
        return hashlib.blake2b(self.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), int(self.starts[0]), int(self.ends[-1])


def _deflated(pieces: Iterable[bytes]) -> Iterator[bytes]:
    unpack = zlib.decompressobj(47)  # gzip or zlib, by the header
    for piece in pieces:
        while piece or unpack.unconsumed_tail:
            yield unpack.decompress(piece, PIECE)
            piece = unpack.unconsumed_tail
            if unpack.eof:
                piece, unpack = unpack.unused_data, zlib.decompressobj(47)


def _blocks(make: Callable) -> Callable[[Iterable[bytes]], Iterator[bytes]]:
    """Unpack with a decompressor that keeps its input until it is asked for more output."""

    def unpacked(pieces: Iterable[bytes]) -> Iterator[bytes]:
        unpack = make()
        for piece in pieces:
            yield unpack.decompress(piece, PIECE)
            while not unpack.needs_input and not unpack.eof:
                yield unpack.decompress(b"", PIECE)
            if unpack.eof:
                return

    return unpacked


class _Source:
    """Pieces of data as a file to read from."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces, self.rest = iter(pieces), b""

    def read(self, size: int) -> bytes:
        if not self.rest:
            self.rest = next((piece for piece in self.pieces if piece), b"")
        out, self.rest = self.rest[:size], self.rest[size:]
        return out


def _zstandard(pieces: Iterable[bytes]) -> Iterator[bytes]:
    reader = zstandard.ZstdDecompressor().stream_reader(_Source(pieces), read_across_frames=True)
    while piece := reader.read(PIECE):
        yield piece


#: First bytes of compressed data, and how to unpack it piece by piece.
COMPRESSED: dict[bytes, Callable[[Iterable[bytes]], Iterator[bytes]]] = {
    b"\x1f\x8b": _deflated,
    b"\x78\x01": _deflated,
    b"\x78\x5e": _deflated,
    b"\x78\x9c": _deflated,
    b"\x78\xda": _deflated,
    b"BZh": _blocks(bz2.BZ2Decompressor),
    b"\xfd7zXZ\x00": _blocks(lzma.LZMADecompressor),
    b"\x28\xb5\x2f\xfd": _zstandard,
}
MAGIC = re.compile(b"|".join(re.escape(magic) for magic in COMPRESSED))


def unpacked(data: bytes) -> Iterator[bytes]:
    """The content of compressed data, in overlapping pieces.

    Data that is compressed several times is unpacked down to its content, and data that unpacks to itself is
    left alone.  Nothing is held but one piece, so each further level is unpacked from the start.  Of damaged or cut-off data, the sound part counts.
    """
    def stream() -> Iterator[bytes]:
        pieces = iter([data])
        for unpack in levels:
            pieces = unpack(pieces)
        with suppress(ValueError, EOFError, OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            yield from pieces

    levels: list[Callable[[Iterable[bytes]], Iterator[bytes]]] = []
    seen, head = {hashlib.blake2b(data).digest()}, data[:8]
    while magic := MAGIC.match(head):
        levels.append(COMPRESSED[magic[0]])
        head = next((piece for piece in stream() if piece), b"")[:8]
        if MAGIC.match(head):
            digest = hashlib.blake2b()
            for piece in stream():
                digest.update(piece)
            if digest.digest() in seen:
                return
            seen.add(digest.digest())
    before = b""
    for piece in stream():
        yield before + piece
        before = (before + piece)[-OVERLAP:]


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[str], tuple[str, list[int]] | None]) -> Layer | None:
    """The whole layer with each run that ``decode`` understands replaced.  ``decode`` also gives the length in the run behind each character."""
    text, starts, ends, at = [], [], [], 0
    for run in pattern.finditer(layer.text):
        if (decoded := decode(run[0])) is None:
            continue
        found, widths = decoded
        edges = run.start() + np.concatenate(([0], np.cumsum(widths))).astype(np.int64)
        text += layer.text[at : run.start()], found
        starts += layer.starts[at : run.start()], layer.starts[edges[:-1]]
        ends += layer.ends[at : run.start()], layer.ends[edges[1:] - 1]
        at = run.end()
    if not text:
        return None
    return Layer("".join([*text, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _percent(run: str) -> tuple[str, list[int]]:
    data = bytes.fromhex(run.replace("%", ""))
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1"), [3] * len(data)
    return text, [3 * len(c.encode()) for c in text]


def _escapes(run: str) -> tuple[str, list[int]] | None:
    text, widths = "", []
    for part in ESCAPE.finditer(run):
        code = int(part[1], 16)
        if text and 0xDC00 <= code < 0xE000 and "\ud800" <= text[-1] < "\udc00":
            text = text[:-1] + chr(0x10000 + (ord(text[-1]) - 0xD800 << 10) + code - 0xDC00)
            widths[-1] += len(part[0])
        elif code <= 0x10FFFF:
            text, widths = text + chr(code), [*widths, len(part[0])]
        else:
            return None
    return text, widths


def _base64_runs(text: str) -> Iterator[np.ndarray]:
    """Places of the characters of each base64 run.  Lines of equal width and a last one that is not longer are one run."""
    for block in BASE64.finditer(text):
        run, width, last = [], 0, 0
        for line in BASE64_LINE.finditer(text, block.start(), block.end()):
            size = line.end() - line.start()
            if run and (last < width or size > width):
                yield np.concatenate(run)
                run = []
            width, last = size if not run else width, size
            run.append(np.arange(line.start(), line.end()))
        yield np.concatenate(run)


def _payloads(layer: Layer) -> Iterator[Layer]:
    """Parts of a layer that hold bytes: base64, and percent escapes of compressed data.

    What stands before a payload, such as the path of a URL, can belong to the
    same run of characters, so each run is decoded from its first four places.
    """
    for places in _base64_runs(layer.text):
        run = "".join(layer.text[a : b + 1] for a, b in _stretches(places))
        coded = run.rstrip("=").replace("-", "+").replace("_", "/")
        for skip in range(4):
            part = coded[skip:]
            part = part[:-1] if len(part) % 4 == 1 else part
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            if (wide := WIDE.search(data)) or LEGIBLE.search(data):
                # ASCII text in UTF-16 is the same text with a zero byte beside each character.
                byte = np.flatnonzero(np.frombuffer(data, np.uint8)) if wide else np.arange(len(data))
                first, last = places[skip + byte * 4 // 3], places[skip + ((byte + 1) * 4 + 2) // 3 - 1]
                yield Layer((data.replace(b"\0", b"") if wide else data).decode("latin-1"), layer.starts[first], layer.ends[last])
            for magic in MAGIC.finditer(data):
                if magic.start() % 3 == 0:
                    yield from _inside(layer, places[skip + magic.start() // 3 * 4], places[-1], data[magic.start() :])
    if "%" in layer.text:
        for run in PERCENT.finditer(layer.text):
            yield from _inside(layer, run.start(), run.end() - 1, bytes.fromhex(run[0].replace("%", "")))


def _stretches(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of the places that follow each other without a gap."""
    gaps = np.flatnonzero(np.diff(places) > 1)
    return zip(places[np.append(0, gaps + 1)].tolist(), places[np.append(gaps, len(places) - 1)].tolist(), strict=True)


def _inside(layer: Layer, first: int, last: int, data: bytes) -> Iterator[Layer]:
    """The layers that compressed bytes hold, one character for each byte: secrets are ASCII, whatever the encoding around them."""
    for piece in unpacked(data):
        piece = piece.replace(b"\0", b"") if b"\0" in piece and WIDE.search(piece) else piece
        if LEGIBLE.search(piece):
            yield Layer(piece.decode("latin-1"), np.broadcast_to(layer.starts[first], len(piece)), np.broadcast_to(layer.ends[last], len(piece)))


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly below one: percent and Unicode escapes replaced in place, and each payload on its own."""
    if "%" in layer.text and (inner := _replaced(layer, PERCENT, _percent)):
        yield inner
    if "\\" in layer.text and (inner := _replaced(layer, ESCAPES, _escapes)):
        yield inner
    yield from _payloads(layer)


def hidden_secrets(text: str) -> set[tuple[int, str, int]]:
    """Secrets in the decoded layers of a text, with the code points of the document that they come from.

    Layers wait in a worklist until none brings a new one.  A text that was seen at the same place ends a cycle.
    Each layer is made only when its turn comes, and is given up once those below it are done.
    """
    if "%" not in text and "\\" not in text and not BASE64.search(text):
        return set()
    place = np.arange(len(text))
    whole = Layer(text, place, place + 1)
    waiting, found, seen = [unwrapped(whole)], set(), {whole.key()}
    while waiting:
        if (layer := next(waiting[-1], None)) is None:
            waiting.pop()
        elif layer.text and (key := layer.key()) not in seen:
            seen.add(key)
            waiting.append(unwrapped(layer))
            found.update((int(layer.starts[a]), kind, int(layer.ends[b - 1])) for a, kind, b in secrets(layer.text))
    return found


def find_secrets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for each document: ``id`` and ``secrets``, an array of ``kind``, ``start``, ``end`` and ``hidden``.

    Spans are in code points, the end exclusive, ordered by start and kind.
    ``hidden`` is true for secrets found only after decoding URL or Unicode
    escapes, base64 or compressed data, nested to any depth; their span is the
    encoded part.  Null and empty texts hold none.
    """

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                plain = set(secrets(text)) if text else set()
                every = plain | (hidden_secrets(text) if text else set())
                order = sorted(every, key=lambda found: (found[0], KINDS.index(found[1]), found[2]))
                found.append([{"kind": s[1], "start": s[0], "end": s[2], "hidden": s not in plain} for s in order])
            yield pd.DataFrame({"id": batch["id"], "secrets": found})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, "id long, secrets array<struct<kind: string, start: long, end: long, hidden: boolean>>")
