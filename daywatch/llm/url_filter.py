"""Allow or block pages by rules on their address and by the links between hosts.

Rules name a host, with all its subdomains, and a path prefix. Pages that no
rule fits are judged by their host: trust starts from hosts with allowed pages
and follows their links; distrust starts from hosts with blocked pages and
goes against the links, to the hosts that link to them. Both are personalised
PageRanks over the weighted host graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.sources.paths import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?i)href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s<>]+)"

DAMPING = 0.85
# Rank that may still be on its way over links, as a share of all, when the ranks count as final.
TOLERANCE = 1e-5
# Rounds between two written tables, which keep the plan short.
ROUNDS_PER_TABLE = 8


@dataclass(frozen=True)
class Rule:
    """Allow or block ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


# Example policy: non-profit sites and French .com sections are fine, some sections are not.
DEFAULT_RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict (true: allow) of the longest rule that fits; null where none does."""
    text, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text, allow = F.when(fits, F.lit(rule.text)).otherwise(text), F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return text, allow


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: links between different hosts found in ``pages(host, html)``.

    A host and the nearest host above it in the table (``blog.example.org``
    and ``example.org``) count as linked once each way.
    """
    targets = F.transform(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1)),
        lambda h: F.translate(F.regexp_replace(h, r"^.*@|:\d+$", ""), UPPER, LOWER),
    )
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
    links = links.where("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.count("*").alias("n"))

    hosts = pages.select("host").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    parents = hosts.select(
        "host",
        F.posexplode(
            F.transform(F.sequence(F.lit(2), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
        ).alias("up", "parent"),
    ).where("parent != ''")
    known = parents.join(hosts.select(F.col("host").alias("parent")), "parent")
    near = known.groupBy("host").agg(F.min_by("parent", "up").alias("parent"))
    up = near.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(1).cast("long").alias("n"))
    down = up.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    return links.unionByName(up).unionByName(down).groupBy("src", "dst").agg(F.sum("n").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """``host, trust, distrust`` from ``links(src, dst, n)`` and ``seeds(host, trust, distrust)``.

    Trust follows links in proportion to their number; distrust goes against
    them. Rank that reaches a host without further links ends there. Every round
    sends on what arrived in the last one, until that is at most ``tolerance``
    of the seeds' rank: however long a chain of links is, its ranks are found.
    """
    ahead = links.select(F.lit(True).alias("trusts"), "src", "dst", "n")
    back = links.select(F.lit(False).alias("trusts"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    edges = ahead.unionByName(back)
    totals = edges.groupBy("trusts", "src").agg(F.sum("n").alias("total"))
    edges = materialize(
        edges.join(totals, ["trusts", "src"]).select("trusts", "src", "dst", (F.col("n") / F.col("total")).alias("share")),
        "host-edges",
    )
    start = seeds.select(
        "host", F.explode(F.create_map(F.lit(True), F.col("trust"), F.lit(False), F.col("distrust"))).alias("trusts", "rank")
    ).where("rank > 0")
    start = materialize(start, "host-seeds")
    total = moving = start.agg(F.sum("rank")).first()[0] or 0.0
    # What stays at a host so far, and what arrived there in the last round and goes on from it.
    ranks = start.select("host", "trusts", (F.col("rank") * (1 - damping)).alias("rank"), F.col("rank").alias("moving"))
    while moving > tolerance * total:
        for _ in range(ROUNDS_PER_TABLE):
            sent = ranks.where("moving > 0").select(F.col("host").alias("src"), "trusts", "moving").join(edges, ["trusts", "src"])
            sent = sent.select(F.col("dst").alias("host"), "trusts", (F.col("moving") * F.col("share") * damping).alias("moving"))
            sent = sent.withColumn("rank", F.col("moving") * (1 - damping))
            both = ranks.withColumn("moving", F.lit(0.0)).unionByName(sent)
            ranks = both.groupBy("host", "trusts").agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving"))
        ranks = materialize(ranks, "host-ranks")
        moving = ranks.agg(F.sum("moving")).first()[0]
    rank = F.col("rank")
    return ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("trusts"), rank)), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(~F.col("trusts"), rank)), F.lit(0.0)).alias("distrust"),
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, min_trust: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url, html)``.

    ``rule`` is the longest rule that fits (null if none) and decides. Else
    the page's host is blocked if trust makes up less than ``min_trust`` of
    its trust and distrust; a host that neither has reached is allowed, as is
    a page without a host.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rule, allow = longest_rule(F.col("host"), F.col("path"), rules)
    judged = placed.withColumns({"rule": rule, "allow": allow})
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("allow"), 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(~F.col("allow"), 1.0).otherwise(0.0)).alias("distrust"),
    )
    ranks = propagate(host_links(placed), seeds)
    blocked = ranks.where(F.col("trust") < min_trust * (F.col("trust") + F.col("distrust")))
    out = judged.drop("html").join(blocked.select("host", F.lit(False).alias("by_host")), "host", "left")
    verdict = F.when(F.coalesce("allow", "by_host", F.lit(True)), "allow").otherwise("block")
    return out.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
