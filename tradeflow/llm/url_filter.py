"""Judge URLs by rules and, where none fits, by a tree of path templates for each host.

The tree is learned from labelled URLs: those that a rule decides, and those whose host has a
word from a blocklist. Level by level, path segments are generalised. Numbers, ids and names
that hardly repeat become wildcards at once. Then sibling branches that behave alike become one
wildcard branch. Each URL thus gets a template, which is rejected if nearly all its labelled URLs
are blocked. The tree is built from counts by distinct path shape, never from single URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.session import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in a host name that mark its pages as unwanted.
HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/ ? #``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``example.com/de/`` fits that host and its subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _segment_shape(segment: Column) -> Column:
    """A segment with its variable parts replaced: numbers, hexadecimal ids, names with digits."""
    return (F.when(segment.rlike(r"^[0-9]+$"), "<number>")
            .when(segment.rlike(r"^[0-9]+\.[A-Za-z]+$"), F.concat(F.lit("<number>"), F.regexp_extract(segment, r"(\.[A-Za-z]+)$", 1)))
            .when(segment.rlike(r"[0-9]"), "<id>").otherwise(segment))


def _alike(count: Column, total: Column, share_count: Column, share_total: Column) -> Column:
    """Whether a branch's share differs from its group's by no more than chance explains (three deviations)."""
    p = (share_count + 1) / (share_total + 2)
    return F.abs(count / total - p) <= 3 * F.sqrt(p * (1 - p) / total) + 0.02


def path_templates(urls: DataFrame, levels: int = 4, rare: float = 3.0) -> DataFrame:
    """Templates of labelled URLs.

    ``urls`` has ``host``, ``shape`` (an array of segments) and ``label`` (``block``, ``allow`` or
    null). Returns ``host, shape, template, blocked, allowed``, one row a distinct shape; the
    counts are the template's. Segments after ``levels`` belong to one branch. Under a parent with over 50
    branches, those with fewer than ``rare`` URLs each are variable names and become ``<name>``.
    """
    tree = (urls.groupBy("host", "shape")
            .agg(F.count("*").alias("n"), F.count_if(F.col("label") == "block").alias("blocked"),
                 F.count_if(F.col("label") == "allow").alias("allowed"))
            .withColumn("template", F.lit("")))
    checkpoint_root(urls.sparkSession)
    sums = [F.sum(c).alias(c) for c in ("n", "blocked", "allowed", "ends")]
    for level in range(levels):
        here = F.get("shape", F.lit(level))
        tree = tree.withColumn("segment", F.coalesce(here, F.lit(""))).withColumn(
            "ends", F.when(F.size("shape") <= level + 1, F.col("n")).otherwise(0))
        children = tree.groupBy("host", "template", "segment").agg(*sums).checkpoint()
        crowd = (children.where(F.col("n") < rare).groupBy("host", "template").agg(F.count("*").alias("names"))
                 .where("names > 50").select("host", "template", F.lit(True).alias("crowded")))
        children = (children.join(crowd, ["host", "template"], "left")
                    .withColumn("name", F.when(F.col("crowded") & (F.col("n") < rare) & ~F.col("segment").startswith("<"), "<name>")
                                .otherwise(F.col("segment"))))
        merged = children.groupBy("host", "template", "name").agg(*sums)
        kind = F.when(F.col("blocked") * 2 > F.col("n"), "-").when(F.col("allowed") * 2 > F.col("n"), "+").otherwise("")
        merged = merged.withColumn("kind", F.when(F.col("name") == "", "end").otherwise(kind))
        group = merged.groupBy("host", "template", "kind").agg(
            F.count("*").alias("branches"), *(F.sum(c).alias(f"all_{c}") for c in ("n", "blocked", "allowed", "ends")))
        alike = reduce(lambda a, b: a & b, (_alike(F.col(c), F.col("n"), F.col(f"all_{c}"), F.col("all_n"))
                                            for c in ("blocked", "allowed", "ends")))
        general = merged.join(group, ["host", "template", "kind"]).select(
            "host", "template", "name",
            F.when((F.col("branches") > 1) & (F.col("kind") != "end") & alike, F.concat(F.lit("*"), "kind"))
            .otherwise(F.col("name")).alias("branch"))
        names = children.select("host", "template", "segment", "name").join(general, ["host", "template", "name"])
        tree = (tree.join(names.select("host", "template", "segment", "branch"), ["host", "template", "segment"])
                .withColumn("template", F.when(F.size("shape") > level, F.concat("template", F.lit("/"), "branch"))
                            .otherwise(F.col("template"))).drop("branch", "segment", "ends").checkpoint())
    tree = tree.withColumn("template", F.when(F.size("shape") > levels, F.concat("template", F.lit("/..."))).otherwise(F.col("template")))
    total = tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    return tree.select("host", "shape", "template").join(total, ["host", "template"])


def judge_urls(pages: DataFrame, rules: dict[str, str], host_words: tuple[str, ...] = HOST_WORDS,
               reject_from: float = 0.8) -> DataFrame:
    """Add ``host, path, rule, verdict, template, purity`` to rows with a ``url``.

    ``rules`` maps rules such as ``example.com/de/`` to ``block`` or ``allow``. The longest fitting
    rule decides; elsewhere a template is blocked if its purity, (blocked + 1) / (labelled + 2), is
    at least ``reject_from``. So unlabelled templates are allowed, as are null and malformed URLs, whose
    host and path are empty. Columns of the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "template", "purity", "shape"]
    url = F.col("url")
    out = pages.drop(*added).withColumns({"host": url_host(url), "path": url_path(url)})
    out = out.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    decided = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), "")) if rules else F.lit(None)
    word = F.col("host").rlike(r"(^|[.-])(" + "|".join(host_words) + r")([.-]|$)") if host_words else F.lit(False)
    out = out.withColumns({
        "verdict": decided.cast("string"),
        "shape": F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), _segment_shape)})
    labelled = out.select("host", "shape", F.coalesce("verdict", F.when(word, "block")).alias("label"))
    templates = path_templates(labelled).withColumn("purity", (F.col("blocked") + 1) / (F.col("blocked") + F.col("allowed") + 2))
    judged = out.join(templates.select("host", "shape", "template", "purity"), ["host", "shape"], "left")
    return (judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("purity") >= reject_from, "block").otherwise("allow")))
            .select(*(c for c in out.columns if c != "shape"), "template", "purity"))
