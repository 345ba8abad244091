"""URL verdicts from rules and, where none fits, from trust and distrust spread over links between hosts.

Each page that the rules allow gives its host trust, which passes on to the
hosts it links to; each blocked page gives its host as much distrust, which
passes on to the hosts that link to it. Both are personalised PageRanks over the same weighted edges,
the second against their direction. What a host would have if every page
were blocked is its reach, so distrust by reach is the share of blocked pages
among those that the host has or leads to. A host is blocked if that share is
large and it has more distrust than trust. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.workspace import ensure_checkpoint_dir

STEPS = 12
DAMPING = 0.8
# Steps between two writes to the checkpoint folder.
WRITE_EVERY = 4
# A host with less distrust by reach is not blocked: a few blocked pages among many, or bad hosts some links away.
LEAST_SHARE = 0.15
# Whether each score passes along the links, or against them.
ALONG = {"trust": True, "distrust": False, "reach": False}


class Rule(NamedTuple):
    """Allows or blocks the urls of a host and its subdomains whose path starts with `path`."""

    allow: bool
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns host and path, as struct(rule, allow); null if none does.

    Rules become one expression, so this is for lists kept by hand; long
    lists of hosts belong in the table of pages' own seeds.
    """
    cases = F.when(F.lit(False), F.lit(None))
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        cases = cases.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow")))
    return cases


def host_edges(pages: DataFrame) -> DataFrame:
    """source, target, weight: how many pages of a host link to a host, itself included.

    Relative links stay on the page's host, which each page counts as linking to.
    """
    link = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.\-]*:)?//([^/?#"'\s>]+)"""
    host, _ = url_parts(F.col("url"))
    targets = F.array_distinct(F.concat(F.array("source"), F.coalesce(F.regexp_extract_all(F.lower("html"), F.lit(link), F.lit(1)), F.array().cast("array<string>"))))
    return (
        pages.select(host.alias("source"), "html")
        .where("source != ''")
        .select("source", F.explode(targets).alias("target"))
        .groupBy("source", "target")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """host and its scores: personalised PageRanks along or against the edges.

    `seeds` has a host and one or more of the columns in ALONG, on one scale. Hosts that none reaches are absent.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    kinds = [kind for kind in ALONG if kind in seeds.columns]
    ways = edges.select(F.lit(True).alias("along"), F.col("source").alias("host"), F.col("target").alias("to"), "weight").union(
        edges.select(F.lit(False), "target", "source", "weight")
    )
    total = ways.groupBy("along", "host").agg(F.sum("weight").alias("total"))
    ways = ways.join(total, ["along", "host"]).select("along", "host", "to", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    # One row for each direction holds all scores that pass that way.
    start = (
        seeds.select("host", F.explode(F.array(F.lit(True), F.lit(False))).alias("along"), *kinds)
        .select("along", "host", *(F.when(F.col("along") == ALONG[kind], F.col(kind)).otherwise(0.0).alias(kind) for kind in kinds))
        .where(" + ".join(kinds) + " > 0")
        .checkpoint()
    )
    scores = start
    for step in range(1, STEPS + 1):
        passed = ways.join(scores, ["along", "host"]).select("along", F.col("to").alias("host"), *((DAMPING * F.col("share") * F.col(kind)).alias(kind) for kind in kinds))
        kept = start.select("along", "host", *(((1 - DAMPING) * F.col(kind)).alias(kind) for kind in kinds))
        scores = passed.union(kept).groupBy("along", "host").agg(*(F.sum(kind).alias(kind) for kind in kinds))
        if step % WRITE_EVERY == 0:
            scores = scores.checkpoint()
    return scores.groupBy("host").agg(*(F.sum(kind).alias(kind) for kind in kinds))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], margin: float = 1.0, least_share: float = LEAST_SHARE) -> DataFrame:
    """page_id, host, path, rule, verdict, trust, distrust and reach for every row of `pages` (page_id, url, html).

    The longest rule that fits a url decides; otherwise its host is blocked if
    its distrust exceeds `margin` times its trust and `least_share` of its reach. Hosts without evidence,
    and urls without a host, are allowed. Null html has no links. Repeated
    rows are judged alike; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(rules))
    ruled = judged.where("host != ''").groupBy("host").agg(
        F.count_if("fit.allow").alias("trust"), F.count_if(~F.col("fit.allow")).alias("distrust"), F.count("*").alias("reach")
    )
    # One scale for all, a page: where few are blocked, each must not weigh more than an allowed one.
    seeds = ruled.select("host", *(F.col(kind).cast("double").alias(kind) for kind in ALONG))
    scores = spread(host_edges(pages), seeds)
    blocked = (F.col("distrust") > margin * F.col("trust")) & (F.col("distrust") > least_share * F.col("reach"))
    verdict = F.coalesce(F.col("fit.allow"), ~blocked, F.lit(True))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.when(verdict, "allow").otherwise("block").alias("verdict"), *ALONG
    )
