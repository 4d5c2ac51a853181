"""Drop lines that recur across documents, such as licences, menus and footers.

Lines are sorted into a tree of fixed depth, as log parsers do: first by their
number of words, then by their leading words.  The lines of a leaf that agree in
most places form a template, and the places in which they differ are its variable fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netmeter.llm.common import kept
from netmeter.llm.components import connected_components
from netmeter.operators.enrich import broadcast_threshold, measured_size_bytes, sized_for_broadcast

#: Stands for a word with a digit: numbers, dates and addresses vary within a template.
FIELD = "*"
#: About so many pairs of neighbouring words of a text are compared with those of others.
SAMPLED_PAIRS = 64


def _spaced(text: Column, others: str) -> Column:
    """``text`` with a space for each of the characters ``others``."""
    for other in others:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text


def _size(line: Column) -> Column:
    """Number of words of a trimmed line, without splitting it."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaf(line: Column, depth: int) -> Column:
    leading = F.substring_index(line, " ", depth)
    # Most lines begin without a number, and to look for a digit is far cheaper than to look for words with one.
    fields = F.when(leading.rlike("[0-9]"), F.regexp_replace(leading, r"\S*[0-9]\S*", FIELD)).otherwise(leading)
    return F.xxhash64(_size(line), fields)


def copy_groups(docs: DataFrame, text_col: str, bands: int = 10, rows: int = 4, alike: float = 0.65) -> DataFrame:
    """``text_key`` and ``copies_of`` for each text that is a near copy of another one.

    Texts are compared by their pairs of neighbouring words, of which long texts
    keep an even sample: the smallest hashes under many seeds (MinHash) agree as often as two texts
    share pairs.  Texts that agree in a whole band of hashes meet the
    first text of their bucket, and are linked if enough of all hashes agree.
    """
    words = F.split(_spaced(F.col(text_col), "\t\r\n"), " ")
    texts = docs.where(F.col(text_col) != "").select(F.xxhash64(text_col).alias("text_key"), words.alias("words"))
    pairs = F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1)))
    texts = texts.select("text_key", pairs.alias("pairs"), (SAMPLED_PAIRS * 2.0**64 / F.size("words") - 2.0**63).alias("below"))
    sample = texts.select("text_key", F.explode(F.filter("pairs", lambda pair: pair.cast("double") < F.col("below"))).alias("pair"))
    hashes = [F.min(F.xxhash64("pair", F.lit(seed))).alias(f"h{seed}") for seed in range(bands * rows)]
    signed = sample.groupBy("text_key").agg(*hashes)
    signed = kept(signed.select("text_key", F.array(*(f"h{seed}" for seed in range(bands * rows))).alias("hashes")))

    buckets = F.array(*(F.xxhash64(F.lit(band), F.slice("hashes", band * rows + 1, rows)) for band in range(bands)))
    placed = signed.select("text_key", F.explode(buckets).alias("bucket"))
    first = placed.groupBy("bucket").agg(F.min("text_key").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    met = placed.join(first, "bucket").where("text_key != first").select("text_key", "first").distinct()
    met = met.join(signed, "text_key").join(signed.select(F.col("text_key").alias("first"), F.col("hashes").alias("others")), "first")
    equal = F.size(F.filter(F.zip_with("hashes", "others", lambda a, b: a == b), lambda same: same))
    links = met.where(equal >= alike * bands * rows).select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    return connected_components(links).toDF("text_key", "copies_of")


def drop_recurring_lines(
    docs: DataFrame,
    text_col: str,
    min_docs: int = 8,
    min_words: int = 3,
    depth: int = 5,
    same_places: float = 0.7,
    long_words: int = 50,
    min_docs_long: int = 3,
    count_col: str | None = "dropped_lines",
) -> DataFrame:
    """``docs`` without the lines of templates that recur in ``min_docs`` or more independent documents.

    All columns stay as they are but the text.  ``count_col``, if not None, is a further column that counts what went.

    A copied document repeats all its lines, and that alone makes none of them
    boilerplate.  So each group of near copies counts as one document.  Chance
    does not repeat long lines: those of over ``long_words`` words go at
    ``min_docs_long`` documents.  A leaf has the template of its most frequent words, and
    each line that recurs often enough without matching it is a further one.  Lines of fewer than ``min_words`` words
    always stay.  A document that would lose all its lines keeps them: whether
    to keep such a document is for a search for duplicates to decide.  Null and empty texts stay as they are.
    """
    text = F.col(text_col)
    lines = docs.select(F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines")).select("text_key", F.explode("lines").alias("line"))
    trimmed = F.trim(_spaced(F.col("line"), "\t\r"))
    lines = lines.where(_size(trimmed) >= min_words).select("text_key", "line", _size(trimmed).alias("size"), _leaf(trimmed, depth).alias("leaf"))

    needed = F.when(F.col("size") > long_words, min_docs_long).otherwise(min_docs)
    leaves = kept(lines.groupBy("text_key", "leaf").agg(F.first("size").alias("size")))
    shared = leaves.groupBy("leaf").agg(F.count("*").alias("docs"), F.first("size").alias("size")).where(F.col("docs") >= needed)
    copies = sized_for_broadcast(kept(copy_groups(docs, text_col)))
    source = F.coalesce("copies_of", "text_key").alias("source")
    sources = leaves.join(shared.select("leaf"), "leaf").join(copies, "text_key", "left").select("leaf", "size", source).distinct()
    frequent = sources.groupBy("leaf").agg(F.count("*").alias("docs"), F.first("size").alias("size")).where(F.col("docs") >= needed)

    frequent = sized_for_broadcast(kept(frequent.select("leaf", needed.alias("needed"))))
    words = F.split(trimmed, " ").alias("words")
    candidates = lines.join(frequent, "leaf").select("text_key", "leaf", F.xxhash64("line").alias("line_key"), words, "needed").distinct()
    candidates = kept(candidates.join(copies, "text_key", "left").select("text_key", "leaf", "line_key", "words", "needed", source))
    by_source = candidates.groupBy("leaf", "line_key", "source").agg(F.first("words").alias("words"), F.first("needed").alias("needed"))
    by_source = kept(by_source)
    by_line = by_source.groupBy("leaf", "line_key").agg(F.first("words").alias("words"), F.first("needed").alias("needed"), F.count("*").alias("docs"))
    by_word = by_line.select("leaf", "docs", F.posexplode("words").alias("place", "word")).groupBy("leaf", "place", "word").agg(F.sum("docs").alias("docs"))
    by_place = by_word.groupBy("leaf", "place").agg(F.max_by("word", F.struct("docs", "word")).alias("word"))
    template = by_place.groupBy("leaf").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("template"))
    equal = F.size(F.filter(F.zip_with("words", "template", lambda a, b: a == b), lambda same: same))
    alike = by_line.join(template, "leaf").where(equal >= F.size("words") * same_places).select("leaf", "line_key")
    enough = by_source.join(alike, ["leaf", "line_key"]).select("leaf", "source", "needed").distinct()
    enough = enough.groupBy("leaf").agg(F.count("*").alias("docs"), F.first("needed").alias("needed")).where("docs >= needed")
    recurring = kept(alike.join(enough, "leaf").select("leaf", "line_key"))

    rest = by_line.join(recurring, ["leaf", "line_key"], "left_anti")
    further = rest.where("docs >= needed").select("leaf", F.col("words").alias("template"))
    recurring = recurring.unionAll(rest.join(further, "leaf").where(equal >= F.size("words") * same_places).select("leaf", "line_key").distinct())
    dropped = kept(candidates.join(recurring, ["leaf", "line_key"]).select("text_key", "line_key"))
    drops = dropped.groupBy("text_key").agg(F.collect_set("line_key").alias("drops"))
    if measured_size_bytes(dropped) <= broadcast_threshold(dropped):
        drops = F.broadcast(drops)

    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"))
    whole = F.split(F.col("row")[text_col], "\n")
    left = F.filter(whole, lambda line: ~F.array_contains("drops", F.xxhash64(line)))
    cleaned = keyed.join(drops, "text_key", "left").withColumn("left", F.when(F.col("drops").isNotNull(), left))
    cleaned = cleaned.withColumn("left", F.when(F.exists("left", lambda line: F.trim(line) != ""), F.col("left")))
    columns = [F.coalesce(F.array_join("left", "\n"), F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    counted = [] if count_col is None else [F.coalesce(F.size(whole) - F.size("left"), F.lit(0)).alias(count_col)]
    return cleaned.select(*columns, *counted)
