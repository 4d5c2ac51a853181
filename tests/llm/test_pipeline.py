"""The stages from documents to packed sequences, one by one.  All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped_lines string, language string, id int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    random = np.random.default_rng(12)
    sounds = {"en": ["the", "th", "ing", "ow", "and", "sh"], "fr": ["eau", "que", "é", "oi", "ais", "le"]}
    words = lambda lang, n: " ".join("".join(random.choice(sounds[lang], 3)) for _ in range(n))
    footer = "All rights reserved by the owners of this site"
    item = words("en", 30)
    docs = {k: (f"{words(lang, 60)}\n{words(lang, 40)}\n{footer}", lang) for k in range(40) for lang in [("en", "fr")[k % 2]]}
    docs[50] = (f"{docs[0][0]}", "en")
    docs[51] = (f"{words('en', 40)} {item} {words('en', 40)}", "en")
    docs |= {52: (None, "en"), 53: ("", None), 54: ("12 34 !", "fr")}
    rows = [(k, text, lang, "s", len(text or ""), "own", "own", 7) for k, (text, lang) in docs.items()]
    rows.append(rows[3])
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, footer


def test_each_stage_takes_out_its_own(spark, tables, tmp_path):
    folder, texts, footer = tables
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        assert docs.where("dropped_lines != 'own' OR language != 'own' OR id != 7").count() == 0
        left.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    clean = sorted([*range(40), 3])
    assert left == [[*clean, 50, 51], [*clean, 50, 51], [*clean, 51], clean]
    assert docs.where(F.col("text").contains(footer) | (F.length("text") != F.col("n_chars"))).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted({r["doc_id"] for r in packed.collect()}) == list(range(40))


def test_no_documents(spark, tables, tmp_path):
    folder = tables[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
