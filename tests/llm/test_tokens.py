"""Token counts, files and packing, against the tokenizers themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from netmeter.llm import packing, token_counts, token_files, tokens, window_packing

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "One, two; three.\nFour (five)... it's six!",
    "  spaces  \n\n and\ttabs \r\n",
    None,
    "",
    " ",
    "naïve İstanbul ΣΑΣ e\u0301 漢字かな \u2003 \x1c 👩‍🚀",
    "a ▁b <0x41> \0 null. <|endoftext|> end",
    "word, " * 3000,
    "One, two; three.\nFour (five)... it's six!",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(10 - k, t, 1) for k, t in enumerate(TEXTS)], "doc long, body string, start int")


def ids(path, text, end):
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_counts_equal_the_unigram_tokenizer(spark, docs):
    pieces = token_counts.vocabulary(PIECES)
    unknown = [piece for piece, _ in pieces].index("<unk>")
    exact = Tokenizer(models.Unigram(pieces, unknown, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    rows = {r["id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, "doc", "body", PIECES).collect()}
    assert [rows[10 - k] for k in range(len(TEXTS))] == [len(exact.encode(t or "").ids) for t in TEXTS]


def test_the_longest_last_piece_wins_a_tie():
    counter = token_counts.UnigramCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", 0.0)])
    assert counter.count("ab") == 2


def test_files_round_trip(spark, docs, tmp_path):
    files = token_files.write_tokens(docs, "doc", "body", WORDS, 2, str(tmp_path))
    rows = sorted(token_files.read_tokens(files).collect(), key=lambda r: r["id"])
    start = 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        expected = ids(WORDS, text, 2)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_single_documents_are_read_and_damage_is_noticed(tmp_path):
    path = tmp_path / "x.zst"
    with path.open("wb") as out:
        writer = token_files.Writer(out)
        for doc in range(5):
            writer.add(doc, bytes([doc] * 400))
        writer.close()
    assert list(token_files.read_documents(str(path), [3, 1])) == [(3, bytes([3] * 400)), (1, bytes([1] * 400))]
    data = bytearray(path.read_bytes())
    data[-10] ^= 1
    path.write_bytes(data)
    with pytest.raises(ValueError):
        list(token_files.read_documents(str(path)))


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_every_letter_is_encoded_as_by_the_tokenizer(path):
    letters = [chr(code) for code in range(0x3400) if chr(code).isprintable() or chr(code).isspace()]
    texts = [f"a{c}. {c}b, {c}, d\n{c}{c}. It's {c}\nÉt{c}é!" for c in letters]
    exact = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.TextEncoder(path).encode(texts)] == [one.ids for one in exact]


def test_recurring_words_stay_remembered_while_others_are_forgotten():
    encoder, exact = tokens.TextEncoder(BYTES, most=80), Tokenizer.from_file(BYTES)
    encoder.known, encoder.older = {}, {}
    letters = "abcdefghijklmnopqrstuvwxyz"
    for first in letters:
        text = "a " + " ".join(f"{first}{second}q" for second in letters[:15])
        if first < "f":
            text += " recurring"
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids
        assert len({*encoder.known, *encoder.older, *encoder.lasting}) <= 80
    assert "recurring" in encoder.known and "abq" not in encoder.known


@pytest.mark.parametrize("capacity, block", [(64, 4096), (64, 3), (2048, 4096)])
def test_windows_hold_every_token_once_with_little_padding(spark, docs, capacity, block):
    rows = window_packing.pack_windows(docs, "doc", "body", BYTES, 1, capacity, block).toPandas().sort_values(["id", "start"])
    for doc, own in rows.groupby("id"):
        expected = ids(BYTES, TEXTS[10 - doc], 1)
        assert b"".join(own["tokens"]) == expected.tobytes() and (own["doc_tokens"] == len(expected)).all()
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (filled.cumsum() - rows["length"] == rows["offset"]).all() and filled.sum().max() <= capacity
    assert all(capacity - n <= capacity // 128 or n & (n - 1) == 0 for n in filled.sum())


def test_pieces_leave_a_task_in_small_frames(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(type(spark.range(1)), "mapInPandas", lambda rows, task, schema: tasks.append(task))
    packing.pieces(spark.createDataFrame([(1, "a")], "doc long, body string"), "doc", "body", BYTES, 0, 64)
    frames = list(tasks[0]([pd.DataFrame({"id": range(3000), "text": "some words"})]))
    assert max(map(len, frames)) <= packing.FRAME_PIECES
    assert [doc for frame in frames for doc in frame["id"]] == list(range(3000))


@pytest.mark.parametrize("seed", range(5))
def test_each_part_goes_to_the_tightest_open_window(seed):
    lengths = sorted(np.random.default_rng(seed).integers(1, 101, 300).tolist(), reverse=True)
    room, windows = [], []
    for at, length in enumerate(lengths):
        fits = [left for left in room if left >= length]
        window = len(room) - 1 - room[::-1].index(min(fits)) if fits else len(room)
        if not fits:
            room.append(100)
            windows.append([])
        room[window] -= length
        windows[window].append(at)
    found = window_packing.best_fit(lengths, 100)
    assert sorted(sum(found, [])) == list(range(300)) and len(found) == len(windows)
    assert sorted(sum(lengths[at] for at in window) for window in found) == sorted(100 - left for left in room)


@pytest.mark.parametrize("share", [2, 100_000])
def test_packed_pieces_hold_every_token_once(spark, docs, share):
    rows = packing.pack(docs, "doc", "body", BYTES, end_id=0, capacity=64, share_pieces=share).toPandas().sort_values(["id", "piece"])
    for doc, own in rows.groupby("id"):
        assert b"".join(own["tokens"]) == ids(BYTES, TEXTS[10 - doc], 0).tobytes()
        assert (own["length"].iloc[1:] == 64).all() and (own["start"] == own["length"].cumsum() - own["length"]).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (filled.cumsum() - rows["length"] == rows["offset"]).all() and filled.sum().max() <= 64


@pytest.mark.parametrize("seed", range(20))
def test_plans_place_everything_in_few_sequences(seed):
    random = np.random.default_rng(seed)
    counts = {int(n): int(random.integers(1, 50)) for n in random.integers(1, 101, 25)}
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = packing.places(packing.plan(counts, 100), length, rank)
    used = np.zeros((sequence.max() + 1, 100), int)
    for s, o, n in zip(sequence, offset, length, strict=True):
        used[s, o : o + n] += 1
    assert used.max() == 1 and used.sum() == length.sum()
    assert (np.diff(used, axis=1) <= 0).all()
    assert len(used) <= 11 / 9 * max(-(-length.sum() // 100), (length > 50).sum()) + 1


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc long, body string")
    assert packing.pack(none, "doc", "body", BYTES).count() == 0
    assert window_packing.pack_windows(none, "doc", "body", BYTES, 1).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(none, "doc", "body", WORDS, 2, str(tmp_path))).count() == 0
    assert token_counts.count_tokens(none, "doc", "body", PIECES).count() == 0
