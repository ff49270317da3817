"""Allow or block pages by rules, and where no rule fits by the links between hosts.

Trust spreads from hosts with allowed pages along their links (a personalised
PageRank); distrust spreads from hosts with blocked pages to those that link to
them.  A host also vouches for its parent domain and the reverse.  A host with
more distrust than trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.stored import store

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Lower-cased host of a url; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        best = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target``, ``weight``: links between hosts, from ``host`` and ``html`` of the pages.

    Links within a host are left out.  Every host is tied to its parent domain in
    both directions, down to the registered name of two labels.
    """
    target = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""), F.lit(1))
    out = pages.select(F.col("host").alias("source"), F.explode(target).alias("target"))
    out = out.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where("source != ''")
    hosts = pages.select("host").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(0), F.size(labels) - 2), lambda i: F.concat_ws(".", F.slice(labels, i + 1, F.size(labels))))
    lines = hosts.where(F.size(labels) > 2).select(above.alias("names"))
    kin = lines.select(F.explode(F.arrays_zip(F.slice("names", F.lit(1), F.size("names") - 1).alias("low"), F.slice("names", F.lit(2), F.size("names") - 1).alias("high"))).alias("k"))
    kin = kin.select("k.low", "k.high").distinct()
    links = out.union(kin).union(kin.select("high", "low"))
    return links.where("source != target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))


def spread(spark: SparkSession, links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 8) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after ``rounds`` steps from the seeds.

    ``seeds`` has ``host``, ``side`` (trust or distrust) and ``share``, which adds
    up to 1 on each side.  Distrust follows the links backwards.
    """
    ways = links.select(F.lit("trust").alias("side"), F.col("source").alias("from"), F.col("target").alias("to"), "weight")
    ways = store(spark, ways.union(links.select(F.lit("distrust"), "target", "source", "weight")), "ways")
    totals = ways.groupBy("side", F.col("from").alias("host")).agg(F.sum("weight").alias("total"))
    totals = store(spark, totals, "totals")
    ways = ways.join(totals.withColumnRenamed("host", "from"), ["side", "from"])
    ways = store(spark, ways.select("side", F.col("from").alias("host"), "to", (F.col("weight") / F.col("total")).alias("part")), "ways")
    seeds = store(spark, seeds.select("side", "host", "share"), "seeds")
    start = seeds.select("side", "host", ((1 - damping) * F.col("share")).alias("share"))
    rank = seeds
    for _ in range(rounds):
        moved = rank.join(ways, ["side", "host"]).select("side", F.col("to").alias("host"), (damping * F.col("share") * F.col("part")).alias("share"))
        rank = store(spark, moved.union(start).groupBy("side", "host").agg(F.sum("share").alias("share")), "ranks")
    return rank.groupBy("host").agg(*(F.sum(F.when(F.col("side") == s, F.col("share")).otherwise(0.0)).alias(s) for s in ("trust", "distrust")))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, least_ratio: float = 1.0, id_column: str = "page_id") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every row of ``pages``.

    ``pages`` has ``url`` and ``html``.  The longest fitting rule decides; the
    host of any other page is blocked if its distrust exceeds ``least_ratio``
    times its trust.  Hosts that neither side reaches, and urls without a host,
    are allowed.  Other columns are not read.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_column).alias("id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    links = host_links(pages)
    ruled = pages.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).select("id", "host", "path", "fit.rule", "fit.verdict")
    ruled = store(spark, ruled, "ruled")
    side = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    seeds = ruled.where("verdict is not null and host != ''").groupBy("host", side.alias("side")).agg(F.count("*").alias("n"))
    total = {r["side"]: r["n"] for r in seeds.groupBy("side").agg(F.sum("n").alias("n")).collect()}
    share = F.col("n") / F.when(F.col("side") == "trust", F.lit(total.get("trust", 1))).otherwise(F.lit(total.get("distrust", 1)))
    scores = store(spark, spread(spark, links, seeds.withColumn("share", share)), "trust")
    joined = ruled.join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > least_ratio * F.col("trust"), "block").otherwise("allow")
    return joined.select("id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page, by rule or by its host's standing among the hosts that link to each other."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet")).withColumnRenamed("id", "page_id")
