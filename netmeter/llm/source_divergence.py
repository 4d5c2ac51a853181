"""Compare the vocabulary of a corpus's sources: which differ from each other, and by which words.

Sources are compared within each language by the smoothed share of every common term.  The comparison is cut along
three axes, two of sources and one of terms.  A task holds two blocks of sources and one block of
terms and adds up their differences there; the sums are then added along the terms.  So neither
a source, nor a pair of them, nor a language has to fit into one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netmeter.llm.common import kept
from netmeter.operators.enrich import sized_for_broadcast

#: Shares are in parts of a thousand million, so that all arithmetic is exact.
WHOLE = 1_000_000_000
#: Added to every count, so that no share is zero.
SMOOTHING = 5
#: Bytes of letters (A-Z in lower case) and of all characters beyond ASCII; every other byte separates terms.
TERM_BYTES = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 32 for code in range(256))
#: Terms that a task counts before it hands them on.
HELD_TERMS = 400_000


def count_terms(docs: DataFrame, text_col: str, language_col: str, source_col: str) -> DataFrame:
    """``lang``, ``source``, ``term``, ``times`` and ``docs`` (documents with the term), added up per task only."""
    columns = {"text": text_col, "lang": language_col, "source": source_col}
    rows = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for name, column in columns.items()))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times: dict[tuple[str, str], Counter] = {}
        docs: dict[tuple[str, str], Counter] = {}
        for batch in batches:
            for text, *group in zip(batch["text"], batch["lang"], batch["source"], strict=True):
                terms = text.encode().translate(TERM_BYTES).split()
                times.setdefault(tuple(group), Counter()).update(terms)
                docs.setdefault(tuple(group), Counter()).update(set(terms))
            if sum(map(len, times.values())) > HELD_TERMS:
                yield from table(times, docs)
                times, docs = {}, {}
        yield from table(times, docs)

    def table(times: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pd.DataFrame]:
        for (lang, source), found in times.items():
            terms = [term.decode() for term in found]
            number = list(map(docs[lang, source].get, found))
            frame = pd.DataFrame({"lang": lang, "source": source, "term": terms, "times": list(found.values()), "docs": number})
            yield frame.astype({name: object for name in ("lang", "source", "term")})

    return rows.mapInPandas(count, "lang string, source string, term string, times long, docs long")


def share(times: str | Column, total: str | Column, terms: str | Column) -> Column:
    """The smoothed share of a term that occurs ``times`` among ``total`` occurrences of ``terms`` terms."""
    times, total, terms = (F.col(c) if isinstance(c, str) else c for c in (times, total, terms))
    part = (times + SMOOTHING).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(29,0)")).cast("long") + 1


def compare_sources(
    docs: DataFrame,
    text_col: str,
    language_col: str,
    source_col: str,
    min_docs: int = 30,
    top_terms: int = 50,
    block_terms: int = 2048,
    block_sources: int = 64,
) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case.  A language keeps those in ``min_docs`` or more of
    its documents.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for
    each other source of the language, whose value is the summed difference of the shares of all kept terms.  Part
    ``term`` has up to ``top_terms`` rows for terms more frequent in the source than in its language, with the difference.
    Ranks begin at 1 with the greatest value; equal values are ordered by item.  Null texts, languages
    and sources are read as empty strings.  Sources without kept terms are compared too; where a language keeps none, all differences are 0.
    """
    counted = count_terms(docs, text_col, language_col, source_col)
    counted = kept(counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))
    common = counted.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    common = kept(common.select(F.col("lang"), "term", "lang_times"))
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", language_col), ("source", source_col)))).distinct()
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    langs = sources.join(langs, "lang", "left").na.fill(0, ["terms", "lang_total"])
    blocks = [F.greatest(F.lit(1), F.ceil(F.col(number) / size)).cast("int").alias(name) for number, size, name in (("terms", block_terms, "term_blocks"), ("sources", block_sources, "source_blocks"))]
    langs = kept(langs.select("lang", "terms", "lang_total", *blocks))

    found = kept(counted.drop("docs").join(sized_for_broadcast(common), ["lang", "term"]))
    totals = found.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(sized_for_broadcast(langs), "lang")
    groups = kept(groups.withColumn("source_block", F.pmod(F.xxhash64("source"), "source_blocks").cast("int")))
    shares = found.join(sized_for_broadcast(groups), ["lang", "source"]).withColumn("share", share("times", "total", "terms"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - share("lang_times", "lang_total", "terms")).alias("value"))
    terms = above.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _differences(groups, common.join(sized_for_broadcast(langs), "lang"), shares)
    both = pairs.unionAll(pairs.select("lang", "item", "source", "value")).withColumn("rank", F.row_number().over(by_value))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return both.withColumn("part", F.lit("pair")).select(columns).unionAll(terms.withColumn("part", F.lit("term")).select(columns))


def _differences(groups: DataFrame, common: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (a later source) and ``value`` for each pair of sources of a language."""
    block = F.pmod(F.xxhash64("term"), "term_blocks").cast("int").alias("term_block")
    sizes = common.groupBy("lang", block).agg(F.count("*").alias("size"))
    missing = F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(0).alias("share")
    # One row without a term for each source and block of terms: the share of terms that the source lacks.
    bare = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    bare = bare.join(sized_for_broadcast(sizes), ["lang", "term_block"], "left").na.fill(0, ["size"])
    columns = ["lang", "source", "term", "share", "size", "term_block", "source_block", "source_blocks"]
    slices = bare.withColumn("term", F.lit(None).cast("string")).withColumn("share", missing).select(columns)
    slices = slices.unionAll(shares.withColumn("term_block", block).withColumn("size", F.lit(0).cast("long")).select(columns))
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)).alias("other")
    cells = slices.select("*", other).withColumn("low", F.least("source_block", "other")).withColumn("high", F.greatest("source_block", "other"))

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        lang, _, low, high = key
        bare = cell["term"].isna()
        heads = cell[bare].sort_values("source")
        sources, lacking = heads["source"].to_numpy(), heads["share"].to_numpy()
        seen = cell[~bare]
        column, terms = pd.factorize(seen["term"])
        values = np.repeat(lacking[:, None], len(terms), 1)
        values[pd.Index(sources).get_indexer(seen["source"]), column] = seen["share"]
        unseen, block = int(heads["size"].iloc[0]) - len(terms), heads["source_block"].to_numpy()
        out = []
        for at in range(len(sources) - 1):
            later = np.arange(at + 1, len(sources))
            if low != high:
                later = later[block[later] != block[at]]
            value = np.abs(values[later] - values[at]).sum(1) + unseen * np.abs(lacking[later] - lacking[at])
            out.append(pd.DataFrame({"lang": lang, "source": sources[at], "item": sources[later], "value": value}))
        found = pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})
        return found.astype({name: object for name in ("lang", "source", "item")})

    cells = cells.select("lang", "source", "term", "share", "size", "source_block", "term_block", "low", "high")
    parts = cells.groupBy("lang", "term_block", "low", "high").applyInPandas(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
