"""Judge URLs by rules, and by what the rules say about similar paths of their host.

The paths of each host form a tree of templates: a segment that varies from page
to page becomes a wildcard.  Rules label the pages that they fit.  A template
whose labelled pages are mostly blocked is rejected with all its other pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netmeter.llm.common import kept

WILDCARD = "*"
#: Standard errors by which the blocked shares of two branches, or of a branch and its host, have to differ for them to stay apart.
SIGNIFICANT = 1.96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, like ``example.org/es/``, whose host is the URL's or above it and whose path begins the URL's; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda rule: (len(rule), rule)):
        above, _, begin = rule.partition("/")
        fits = ((host == above) | host.endswith("." + above)) & path.startswith("/" + begin)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judge(
    pages: DataFrame,
    id_col: str,
    url_col: str,
    allow: list[str],
    block: list[str],
    depth: int = 4,
    min_share: float = 0.05,
    prior_pages: float = 10.0,
    reject_above: float = 0.5,
) -> DataFrame:
    """Allow or block every URL.

    Returns ``id``, ``host``, ``path``, ``rule`` (the longest that fits, or
    null), ``template`` (the path with wildcards), ``blocked_share`` and
    ``verdict``: the rule's, or ``block`` where the template's share is above ``reject_above``.

    The tree has ``depth`` levels, the last of which holds the rest of the path.
    A segment with a digit, or with less than ``min_share`` of its parent's pages, is variable.
    Branches whose labelled pages are blocked about as often as their host's, or as each other's, are merged and judged
    together.  Shares are smoothed with ``prior_pages`` pages at the host's share, which is smoothed
    in the same way with that of all hosts.  Null URLs and URLs without a host count as one host without a path.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), allow + block))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block).cast("int"))
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    rows = kept(rows.withColumn("blocked", blocked).withColumn("parts", parts))

    paths = rows.groupBy("host", "parts").agg(F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
    tree = paths.withColumn("template", F.lit(""))
    for level in range(depth):
        here = F.get("parts", F.lit(level)) if level < depth - 1 else F.array_join(F.slice("parts", depth, 1 << 30), "/")
        tree = tree.withColumn("part", F.when(F.size("parts") > level, here))
        sizes = tree.groupBy("host", "template", "part").agg(F.sum("pages").alias("size"))
        whole = sizes.groupBy("host", "template").agg(F.sum("size").alias("whole"))
        fixed = sizes.join(whole, ["host", "template"]).where((F.col("size") >= F.col("whole") * min_share) & ~F.col("part").rlike("[0-9]"))
        fixed = fixed.select("host", "template", "part", F.lit(True).alias("fixed"))
        named = F.when(F.col("part").isNull(), "").when(F.col("fixed"), F.concat(F.lit("/"), "part")).otherwise(f"/{WILDCARD}")
        tree = tree.join(fixed, ["host", "template", "part"], "left").withColumn("template", F.concat("template", named)).drop("fixed", "part")
    tree = kept(tree)

    def share(of: DataFrame, prior: Column) -> Column:
        return (of["blocked"] + prior * prior_pages) / (of["labelled"] + prior_pages)

    sums = [F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")]
    total = tree.agg(*sums).first()
    everywhere = F.lit((total["blocked"] or 0) / max(1, total["labelled"] or 0))
    hosts = tree.groupBy("host").agg(*sums)
    hosts = hosts.select("host", share(hosts, everywhere).alias("host_share"))
    branches = tree.groupBy("host", "template").agg(*sums).join(hosts, "host")
    labelled = F.greatest("labelled", F.lit(1))
    own = F.col("blocked") / labelled
    error = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) / labelled)
    apart = (F.col("labelled") > 0) & (F.abs(own - F.col("host_share")) > error * SIGNIFICANT)
    branches = branches.withColumn("side", F.when(apart, own > F.col("host_share"))).withColumn("own", own)

    # In order of their shares, the branches on one side of the host's are cut wherever two neighbours differ.
    by_share = Window.partitionBy("host", "side").orderBy("own", "template")
    before = {name: F.lag(name).over(by_share) for name in ("own", "blocked", "labelled")}
    pooled = (F.col("blocked") + before["blocked"]) / (labelled + before["labelled"])
    error = F.sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / F.greatest(before["labelled"], F.lit(1))))
    cut = F.coalesce(F.col("own") - before["own"] > error * SIGNIFICANT, F.lit(False)).cast("int")
    group = F.concat_ws(" ", F.col("side").cast("string"), F.sum("cut").over(by_share).cast("string"))
    branches = kept(branches.withColumn("cut", cut).withColumn("branch", F.when(F.col("side").isNull(), WILDCARD).otherwise(group)))
    merged = branches.groupBy("host", "branch").agg(*sums, F.first("host_share").alias("host_share"))
    merged = merged.select("host", "branch", share(merged, F.col("host_share")).alias("blocked_share"))
    templates = branches.join(merged, ["host", "branch"]).select("host", "template", "blocked_share")
    judged = tree.join(templates, ["host", "template"]).select("host", "parts", "template", "blocked_share")
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    verdict = F.coalesce(by_rule, F.when(F.col("blocked_share") > reject_above, "block").otherwise("allow"))
    return rows.join(judged, ["host", "parts"]).select("id", "host", "path", "rule", "template", "blocked_share", verdict.alias("verdict"))
