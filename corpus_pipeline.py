"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the session, the documents left by the stage before it and the
folder of tables, and returns the documents it leaves with the same columns,
further ones included.  The last one returns the packed pieces.  Documents without
text or without a letter have no language and go in the first stage.  An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.llm import decontaminate, language, line_templates, packing, simhash
from netmeter.llm.common import without
from netmeter.llm.queries import tokenizer_file
from netmeter.session import scratch_folder
from netmeter.sources.tables import read_table

#: A document goes if no learned language is more likely than all others together.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents without text in any of the languages that the table's labels name."""
    model = language.train(docs, "text", "lang")
    found = language.identify(docs, "doc_id", "text", model)
    unknown = (F.col("language") == language.UNDETERMINED) | (F.col("score") < LEAST_SCORE)
    return without(docs, "doc_id", found.where(unknown).select("id"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that recur across documents; every document stays."""
    cleaned = line_templates.drop_recurring_lines(docs, "text", count_col=None)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are one document: they stay or go together.
    """
    groups = simhash.near_duplicates(docs, "doc_id", "text", shingle_words=4, max_bits=4)
    return without(docs, "doc_id", groups.where("id != component_id").select("id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item or an edited copy of one."""
    leaks = decontaminate.contaminated(docs, "doc_id", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return without(docs, "doc_id", leaks.select("id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens."""
    packed = packing.pack(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("recurring lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    What a stage leaves is written to the session's shared checkpoint folder and read again by the next.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    *stages, (_, last) = STAGES
    for number, (_, stage) in enumerate(stages):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return last(spark, docs, sf_dir)
