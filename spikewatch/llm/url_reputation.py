"""Allow or block pages by rules and, where none fits, by the links between their hosts.

Trust flows along links from hosts whose pages the rules allow; distrust flows against them, since
a host that links to blocked ones is suspect. Both are personalised PageRanks over the weighted
graph of hosts, computed by joins and sums in Spark.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.storage import stored
from spikewatch.session import materialize


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: The longest rule that fits decides.
RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
DAMPING, STEPS = 0.85, 10
#: A host is blocked if distrust makes up more than this share of what reaches it.
MOST_DISTRUST = 0.5
#: Start tags with a link, and the address in it.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowered."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null without one."""
    choice = {}
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice[rule] = fits
    name = F.coalesce(*(F.when(fits, F.lit(r.name)) for r, fits in choice.items()), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(fits, F.lit(r.verdict)) for r, fits in choice.items()), F.lit(None).cast("string"))
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Edges ``source, target, weight`` between hosts; weights leaving a host add up to 1.

    Links without a host of their own stay on the page's and carry nothing.
    """
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("link"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("x:"), "link")).otherwise(F.col("link")))
    counted = (
        links.select(F.col("host").alias("source"), target.alias("target"))
        .where("source != '' AND target != '' AND source != target")
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counted.groupBy("source").agg(F.sum("n").alias("total"))
    return counted.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank ``host, rank`` along ``links`` from ``seeds`` (``host, rank``)."""
    start = seeds.select("host", (F.col("rank") * (1 - DAMPING)).alias("rank"))
    ranks = seeds
    for _ in range(steps):
        passed = ranks.join(links, ranks["host"] == links["source"]).select(
            F.col("target").alias("host"), (F.col("rank") * F.col("weight") * DAMPING).alias("rank")
        )
        ranks = materialize(passed.union(start).groupBy("host").agg(F.sum("rank").alias("rank")))
    return ranks


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page.

    The longest rule that fits the url decides. Without one, a page is blocked if its host gets
    more distrust than trust over links, else allowed. Distrust starts at hosts that a rule blocks from
    their root, trust at those that one allows, or of which rules allow every page. A rule that blocks
    one path says nothing of the rest of its host. A null url, or one without ``://``, has an empty host and path and is
    allowed. Each row gets a row, also where ids repeat or are null.
    """
    placed = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("html").cast("string").alias("html")
    )
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = stored(placed.select("page_id", "host", "path", name.alias("rule"), verdict.alias("ruled")), "ruled-pages")
    links = materialize(host_links(placed))
    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    sums = backward.groupBy("source").agg(F.sum("weight").alias("total"))
    backward = backward.join(sums, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("weight"))
    pages = ruled.where("host != ''").groupBy("host").agg(F.bool_and(F.coalesce(F.col("ruled") == "allow", F.lit(False))).alias("all_allowed"))
    root = fitting_rule(F.col("host"), F.lit("/"), rules)[1]
    hosts = stored(pages.withColumn("root", F.when(root.isNull() & F.col("all_allowed"), "allow").otherwise(root)), "page-hosts")

    def seeds(verdict: str) -> DataFrame:
        alike = hosts.where(F.col("root") == verdict).select("host")
        # All seeds together weigh 1, so that more rules of one kind do not weigh more.
        return alike.withColumn("rank", F.lit(1.0 / max(alike.count(), 1)))

    trust = spread(links, seeds("allow")).withColumnRenamed("rank", "trust")
    distrust = spread(backward, seeds("block")).withColumnRenamed("rank", "distrust")
    reputation = stored(trust.join(distrust, "host", "full").na.fill(0.0), "host-reputation")
    suspect = F.col("distrust") > MOST_DISTRUST * (F.col("trust") + F.col("distrust"))
    return ruled.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(suspect, F.lit("block")), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
