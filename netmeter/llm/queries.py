"""The operators of this package applied to the tables of a folder.

Each function takes a session and the folder that holds the tables, works on
the whole table and returns one row for each of its rows unless it says otherwise.
Tokenizer files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.llm import decontaminate, embeddings, language, line_templates, packing, secret_scan, simhash, source_divergence, token_counts, token_files, url_filter, vector_codes, window_packing
from netmeter.llm.common import kept
from netmeter.operators.enrich import sized_for_broadcast
from netmeter.session import scratch_folder
from netmeter.sources.tables import read_table

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group at a distance of at most four bits."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), "doc_id", "text", shingle_words=4, max_bits=4)
    return found.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens a unigram tokenizer makes of each document.

    The model file is a BPE model whose merge ranks are read as unigram scores, so the
    counts differ from those of the BPE tokenizer itself.
    """
    found = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), "doc_id", "text", tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A row for each document and benchmark item where the document holds the item or an edited copy."""
    documents, items = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    found = decontaminate.contaminated(documents, "doc_id", "text", items, "item_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def written_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and describe what is read back from them."""
    documents = read_table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "token-files")
    files = token_files.write_tokens(documents, "doc_id", "text", tokenizer_file("word_bpe_49k.json"), end_id=2, folder=folder)
    return token_files.read_tokens(files).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of those in the open, and the spans of all."""
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"), "doc_id", "text")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: ~s["hidden"])
    counts = [number(kind) for kind in secret_scan.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 2048 tokens."""
    packed = packing.pack(read_table(spark, sf_dir, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return describe_pieces(packed)


def describe_pieces(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their tokens."""
    digest = F.crc32("tokens").alias("ids_crc32")
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", digest, "sequence_id", "offset")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model that has not seen a quarter of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(documents.where(~held_out), "text", "lang")
    found = language.identify(documents, "doc_id", "text", model)
    return found.select(
        F.col("id").alias("doc_id"),
        (F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of near duplicates, its group, and whether it stays."""
    return embeddings.near_duplicates(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.judge(read_table(spark, sf_dir, "pages"), "page_id", "url", ALLOWED_URLS, BLOCKED_URLS).withColumnRenamed("id", "page_id")


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without the lines that recur across them."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(documents, "text")


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each apart."""
    return source_divergence.compare_sources(read_table(spark, sf_dir, "documents"), "text", "lang", "source")


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's code and error, with the error of all vectors of its label and a digest of the codebooks."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    codes, books = vector_codes.compress(embeddings, "vec_id", "embedding")
    return describe_codes(codes, books, embeddings.select("vec_id", "label"))


def describe_codes(codes: DataFrame, books: np.ndarray | None, labels: DataFrame) -> DataFrame:
    """Codes in hexadecimal digits, with errors summed by label; ``labels`` has ``vec_id`` and ``label``."""
    digits = F.array_join(F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    rows = kept(codes.select(F.col("id").alias("vec_id"), digits.alias("code"), "error").join(labels, "vec_id"))
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = "" if books is None else hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = rows.join(sized_for_broadcast(sums), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training window of at most 2048 tokens."""
    documents = read_table(spark, sf_dir, "documents")
    packed = window_packing.pack_windows(documents, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
