"""Near duplicates, against comparing every pair."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from netmeter.llm import buckets, embeddings, simhash
from netmeter.llm.components import connected_components


def smallest_reachable(near: np.ndarray) -> list[int]:
    low = np.arange(len(near))
    for _ in near:
        low = np.array([min(low[row | (np.arange(len(near)) == at)]) for at, row in enumerate(near)])
    return low.tolist()


def plain_fingerprint(text: str | None) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_documents(spark):
    random = np.random.default_rng(1)
    base = [" ".join(random.choice(list("abcdefghijklmnop"), 300)) for _ in range(12)]
    texts = base + [t.replace("a b", "a x", 1) for t in base] + base[:3] + ["One two", "one  two\n", "ÉA b c d e", "éa b c d e", "", None, "\u00a0", " \t"]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc long, body string, fingerprint string")
    rows = {r["id"]: r for r in simhash.near_duplicates(docs, "doc", "body").collect()}
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    assert [int(rows[k]["fingerprint"], 16) for k in range(len(texts))] == prints.tolist()
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert [rows[k]["component_id"] for k in range(len(texts))] == smallest_reachable(near)


def test_no_near_fingerprints_are_missed(spark):
    random = np.random.default_rng(2)
    first = random.integers(0, 2**63, 150, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in random.choice(64, k % 6, replace=False)) for k in range(150)]
    prints = np.unique(np.concatenate([first, first ^ np.array(flips, np.uint64)]))
    table = spark.createDataFrame([(k, int(p)) for k, p in enumerate(prints.view(np.int64))], "id long, fingerprint long")
    groups = {r["node"]: r["component"] for r in connected_components(simhash.linked_fingerprints(table)).collect()}
    assert [groups.get(k, k) for k in range(len(prints))] == smallest_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 4)


def test_large_buckets_are_split_without_losing_pairs(spark):
    rows = spark.range(300).selectExpr("id", "id % 2 AS bucket")

    def count(batches):
        for batch, number in buckets.whole_cells(batches):
            yield batch.iloc[:1].assign(pairs=sum(len(left) for left, _ in buckets.pairs(batch, number)))[["pairs"]]

    found = buckets.cells(rows, "id", chunk_rows=20).mapInPandas(count, "pairs long").toPandas()
    assert found["pairs"].sum() == 2 * 150 * 149 // 2


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    assert {(r["node"], r["component"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(1, 60)}


def test_embeddings(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(15, 24))
    vectors = (np.repeat(centres, 6, 0) + random.normal(size=(90, 24)) * 0.15).tolist()
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    sound = len(vectors)
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors)], "vec long, vector array<double>, links int")
    rows = {r["id"]: r for r in embeddings.near_duplicates(table, "vec", "vector").collect()}
    unit = np.array(vectors[:sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [rows[k]["n_links"] for k in range(len(vectors))] == [*(near.sum(1) - 1), *[0] * (len(vectors) - sound)]
    assert [rows[k]["component_id"] for k in range(len(vectors))] == [*smallest_reachable(near), *range(sound, len(vectors))]
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in rows.values())


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "d long, t string"), "d", "t").count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "d long, v array<float>"), "d", "v").count() == 0
