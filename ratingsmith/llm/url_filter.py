"""Allows or blocks pages by rules for hosts and paths, and by the links of their hosts.

1. A page's url is held against rules such as `example.com/en/`, which hold for the host, its
   subdomains and every path that begins so. The longest rule that fits decides.
2. Hosts with most of their pages allowed are trusted seeds, those with most blocked are bad seeds.
   Trust follows links from host to host by personalised PageRank, and distrust goes back from a
   host to those that link to it.
3. Pages without a rule are blocked if enough distrust, and more of it than trust, reached their host.

The host stands after the first `://` and ends at `/`, `?` or `#`, with A-Z folded; the path goes on to `?`
or `#`. Both are empty without `://` or url; such pages are allowed unless links say otherwise.
Only links that name a host count, so pages without any leave just the seeds. Null or empty html has
no links. Repeated rows are judged each, and count each; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.groups import frequent_keys, join_facts
from ratingsmith.llm.tables import keep
from ratingsmith.session import materialize
from ratingsmith.sources.tables import read_table

#: (verdict, host and path).
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]
#: Share of a host's rank that goes on along its links.
FOLLOWED = 0.85
#: A host with this much distrust is bad; a bad seed that nothing else touches has 1 - FOLLOWED.
BAD = 0.1
#: Passes end when no host's rank changes by more than this, which takes some 40 of them at most.
PRECISION = 1e-3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: DataFrame, frequent: DataFrame) -> DataFrame:
    """`pages` (host, path and others) with `rule` and `ruled`, the longest fitting rule and its verdict, or null.

    Rules (verdict, rule) are matched with each host's endings once, so pages only test those of their host.
    """
    by_ending = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("ending"),
                             F.expr("substr(rule, instr(rule, '/'))").alias("start"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(F.length("rule").alias("length"), "rule", "verdict", "start")
    of_host = (pages.select("host").distinct().select("host", F.explode(endings).alias("ending"))
               .join(by_ending, "ending").groupBy("host")
               .agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules")))
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    return (join_facts(pages, of_host, "host", frequent).withColumn("fit", F.get(fits, F.lit(0)))
            .select(*pages.columns, F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled")))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): how many pages of one host link to another."""
    linked = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)),
                                          lambda host: F.translate(host, UPPER, LOWER)))
    return (pages.select(host_of(F.col("url")).alias("source"), F.explode(linked).alias("target"))
            .filter("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(kind, host, rank) from seeds (kind, host): trust flows with links (source, target, n), distrust against them."""
    ways = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "n"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "n")
    )).alias("way")).select("way.*")
    total = ways.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    shares = materialize(ways.join(total, ["kind", "host"])
                         .select("kind", "host", "next", (F.lit(FOLLOWED) * F.col("n") / F.col("total")).alias("share")))
    start = materialize(seeds.select("kind", "host", F.lit(1 - FOLLOWED).alias("rank")))
    ranks = start
    while True:
        flowed = ranks.join(shares, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), (F.col("rank") * F.col("share")).alias("rank"), F.lit(0.0).alias("last"))
        moved = materialize(start.withColumn("last", F.lit(0.0)).unionByName(flowed)
                            .unionByName(ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("last")))
                            .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("last").alias("last")))
        ranks = moved.drop("last")
        if moved.filter(F.abs(F.col("rank") - F.col("last")) > PRECISION).isEmpty():
            return ranks


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict, and the trust and distrust of the host, for pages (page_id, url, html)."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    frequent = keep(frequent_keys(urls, "host", {"pages": F.count(F.lit(1))}), "frequent-hosts")
    ruled = keep(apply_rules(urls, rules, frequent), "ruled-pages")
    most = F.count(F.lit(1)) / 2
    kind = (F.when(F.count_if(F.col("ruled") == "allow") > most, "trust")
            .when(F.count_if(F.col("ruled") == "block") > most, "distrust"))
    seeds = ruled.groupBy("host").agg(kind.alias("kind")).filter("kind is not null")
    reached = spread(seeds, host_links(pages)).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
          for kind in ("trust", "distrust")])
    bad = (F.col("distrust") >= BAD) & (F.col("distrust") > F.col("trust"))
    return join_facts(ruled, reached, "host", frequent).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block"), F.lit("allow")).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of the pages table with its verdict."""
    return judge(read_table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "verdict string, rule string"))
