"""Token ids in compressed binary files from which single documents can be read.

A file is in the seekable Zstandard format: one independent frame for each
document, then a seek table with every frame's sizes and checksum, so any
Zstandard reader can unpack it whole and :func:`read_documents` only the
documents asked for.  A skippable frame before the seek table holds the document ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netmeter.llm.common import kept
from netmeter.llm.tokens import encoder

SKIPPABLE_IDS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Compressed size, size and checksum (the low half of XXH64) of a frame.
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER, HEADER = struct.Struct("<IBI"), struct.Struct("<II")
HAS_CHECKSUMS = 0x80
#: Stands for a null document id.
NO_ID = -(1 << 63)


class Writer:
    """Writes one file, a frame at a time."""

    def __init__(self, out):
        self.out, self.ids, self.entries = out, [], []
        self.pack = zstandard.ZstdCompressor(level=3, write_content_size=True).compress

    def add(self, doc: int, data: bytes) -> None:
        frame = self.pack(data)
        self.out.write(frame)
        self.ids.append(doc)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        ids, entries = np.array(self.ids, "<i8").tobytes(), np.array(self.entries, ENTRY).tobytes()
        self.out.write(HEADER.pack(SKIPPABLE_IDS, len(ids)) + ids)
        self.out.write(HEADER.pack(SKIPPABLE_SEEK_TABLE, len(entries) + FOOTER.size) + entries)
        self.out.write(FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE))


def read_index(file, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The document ids of a file and its seek table, from the file's end alone."""
    file.seek(size - FOOTER.size)
    frames, flags, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE or flags != HAS_CHECKSUMS:
        raise ValueError("not a file of token ids")
    length = frames * (ENTRY.itemsize + 8) + FOOTER.size + HEADER.size
    file.seek(size - length)
    tail = file.read(length)
    return np.frombuffer(tail, "<i8", frames), np.frombuffer(tail, ENTRY, frames, frames * 8 + HEADER.size)


def read_documents(path: str, places: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
    """Id and token ids (little-endian unsigned 32-bit) of the documents at ``places``, or of all in order.

    Reads and unpacks only their frames and raises ``ValueError`` where a checksum differs.
    """
    system, name = fs.FileSystem.from_uri(path)
    unpack = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(name) as file:
        ids, entries = read_index(file, file.size())
        starts = np.concatenate(([0], np.cumsum(entries["packed"], dtype=np.int64)))
        for place in range(len(ids)) if places is None else places:
            packed, size, checksum = entries[place].tolist()
            file.seek(int(starts[place]))
            data = unpack(file.read(packed)) if size else b""
            if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"{path}: document {place} is damaged")
            yield int(ids[place]), data


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the token ids of all documents to files under ``folder``, in ascending order of id.

    Every document ends with ``end_id``; a null or empty text is that id alone,
    and a null id comes first.  Returns the table of the files: ``path``,
    ``documents``, ``tokens`` and ``start``, the tokens in all files before it.  A task that
    runs again writes a file of another name, and the table names only files
    that are complete.  ``folder`` is shared by the executors and can be opened by Arrow.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        path = f"{folder}/{uuid.uuid4().hex}.ids.zst"
        writer = out = None
        for batch in batches:
            for doc, tokens in zip(batch["id"], encode(batch["text"]), strict=True):
                if writer is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                    writer = Writer(out)
                writer.add(doc, tokens + end)
        if writer is not None:
            writer.close()
            out.close()
            tokens = sum(size for _, size, _ in writer.entries) // 4
            yield pd.DataFrame({"path": [path], "first_id": writer.ids[0], "documents": len(writer.ids), "tokens": tokens})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = kept(ordered.mapInPandas(write, "path string, first_id long, documents long, tokens long"))
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Read written files back: ``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                found = [(doc, len(data) // 4, zlib.crc32(data)) for doc, data in read_documents(path)]
                out = pd.DataFrame(found, columns=["id", "n_tokens", "ids_crc32"])
                out["start"] = start + out["n_tokens"].cumsum() - out["n_tokens"]
                out["id"] = out["id"].astype("Int64").mask(out["id"] == NO_ID)
                yield out

    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInPandas(read, "id long, n_tokens long, ids_crc32 long, start long")
