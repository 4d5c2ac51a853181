"""Source comparison and vector codes, against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netmeter.llm import queries, source_divergence, vector_codes


def plain_comparison(docs, min_docs, top):
    docs = [tuple(value or "" for value in doc) for doc in docs]
    out = []
    for lang in {lang for _, lang, _ in docs}:
        terms = [(source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))) for text, of, source in docs if of == lang]
        common = [term for term, n in Counter(t for _, found in terms for t in set(found)).items() if n >= min_docs]
        count = {source: Counter() for source, _ in terms} | {None: Counter()}
        for source, found in terms:
            count[source].update(t for t in found if t in common)
            count[None].update(t for t in found if t in common)
        p = {g: {t: 1 + 10**9 * (n[t] + 5) // (n.total() + 5 * len(common)) for t in common} for g, n in count.items()}
        for source in count.keys() - {None}:
            pairs = [(sum(abs(p[source][t] - p[other][t]) for t in common), other) for other in count.keys() - {None, source}]
            own = [(p[source][t] - p[None][t], t) for t in common if count[source][t] and p[source][t] > p[None][t]]
            for part, rows, most in (("pair", pairs, None), ("term", own, top)):
                rows = sorted(rows, key=lambda row: (-row[0], row[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(5, 2), (4096, 64)])
def test_sources_equal_a_plain_comparison(spark, blocks):
    random = np.random.default_rng(4)
    words = ["Apple", "apple", "ÉTÉ", "été", "漢字", "x_y", "don't", "b2b", " ", *(f"w{chr(97 + k)}" for k in range(20))]
    docs = [(" ".join(random.choice(words, 12)), str(random.choice(["en", "de"])), f"s{random.integers(7)}") for _ in range(90)]
    docs += [(None, "en", "s1"), ("", None, None), ("apple", None, "s2"), ("12 .", "en", "only numbers"), *[docs[0]] * 5]
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "body string, lang string, place string, term int")
    found = source_divergence.compare_sources(table, "body", "lang", "place", 3, 4, *blocks)
    assert sorted(tuple(row) for row in found.collect()) == plain_comparison(docs, 3, 4)
    assert source_divergence.compare_sources(table.limit(0), "body", "lang", "place").count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    times, total, terms = 3 * 10**17 + 1, 9 * 10**17 + 7, 1_000_003
    row = spark.range(1).select(source_divergence.share(F.lit(times), F.lit(total), F.lit(terms))).first()
    assert row[0] == 1 + 10**9 * (times + 5) // (total + 5 * terms)


def plain_codes(vectors, parts, entries, rounds):
    whole = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = [whole[:entries, part].tolist() for part in range(parts)]

    def nearest(book, values):
        return min((sum((a - b) ** 2 for a, b in zip(entry, values)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for part in range(parts):
            own = [nearest(books[part], row)[1] for row in whole[:, part].tolist()]
            for at in set(own):
                mine = whole[[k for k, entry in enumerate(own) if entry == at], part]
                books[part][at] = [int(total) // len(mine) for total in mine.sum(0)]
    found = [[nearest(books[part], row) for part, row in enumerate(vector)] for vector in whole.tolist()]
    return [[at for _, at in row] for row in found], [sum(error for error, _ in row) for row in found], books


def test_codes_equal_a_plain_version(spark):
    random = np.random.default_rng(9)
    vectors = (random.normal(size=(300, 16)) / 4).round(1).tolist()  # rounded, so that many distances are equal
    vectors += vectors[:20]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(k, v, k % 3 or None) for k, v in enumerate(vectors)] + [(-1 - k, v, 1) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, entries array<double>, label int").repartition(5)
    codes, books = vector_codes.compress(table, "vec_id", "entries", parts=4, entries=40)
    expected, errors, plain = plain_codes(vectors, 4, 40, 2)
    assert books.tolist() == plain
    assert sorted(map(tuple, codes.collect())) == [(k, entries, error) for k, (entries, error) in enumerate(zip(expected, errors))]
    described = queries.describe_codes(codes, books, table.select("vec_id", "label")).orderBy("vec_id").collect()
    digest = hashlib.sha256(",".join(str(x) for book in plain for entry in book for x in entry).encode()).hexdigest()
    sums = {label: sum(e for k, e in enumerate(errors) if (k % 3 or None) == label) for label in (None, 1, 2)}
    assert [tuple(r) for r in described] == [
        (k, "".join(f"{e:02x}" for e in expected[k]), errors[k], sums[k % 3 or None], digest) for k in range(len(vectors))
    ]
    none, nothing = vector_codes.compress(table.where("vec_id < 0"), "vec_id", "entries")
    assert nothing is None and queries.describe_codes(none, nothing, table.select("vec_id", "label")).count() == 0


def test_tree_passes_over_far_groups_only():
    random = np.random.default_rng(10)
    for spread in (1, 3, 1000):
        entries, asked = random.integers(-spread, spread, (64, 4)), random.integers(-spread, spread, (500, 4))
        entry, distance = vector_codes.EntryTree(entries).nearest(asked)
        every = vector_codes.squared(asked, entries)
        assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()
