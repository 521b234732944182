"""Judging web pages by hand-kept URL rules and, beyond those, by their host's record.

A host with few judged pages says little by itself.  Its share of good pages
is therefore shrunk towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards that of all pages, each
through a beta prior whose strength is estimated from how much the groups of
that level really differ.  A host is blocked only when even the upper bound
of its posterior share of good pages is low, so unknown hosts stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import quality_rules
from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

#: A host is blocked when its share of good pages is below this, as sure as BOUND
#: standard deviations of the posterior.
LEAST_GOOD_SHARE = 0.5
BOUND = 1.645
#: Limits of a prior's strength, in pages.
PRIOR_PAGES = (4.0, 1000.0)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: From the host: the public suffix, with two labels for names like co.uk, and
#: the registered domain with one label more.
SUFFIX = r"(?:^|\.)((?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"
DOMAIN = r"((?:[^.]+\.)?(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*))$"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2))


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or null.

    The rules are a short list kept by hand, so they become one expression.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host`` and ``good`` of every page, judged by its text without tags."""
    text = F.regexp_replace("html", "<[^<>]*>", " ")
    texts = pages.select(url_parts(F.col("url"))[0].alias("host"), text.alias("text"))
    measured = quality_rules.measure(texts).select("row.host", *quality_rules.MEASURES)
    measured = written_table(measured, "page-measures")
    judged = quality_rules.judge(measured, quality_rules.estimate_reliability(measured))
    return judged.select("host", F.col("kept").alias("good"))


def _shrink(groups: DataFrame, prior: Column) -> DataFrame:
    """Adds ``share`` and ``weight``: posterior mean and pages behind it, for ``good`` of ``pages``.

    The prior's strength follows from the variance of the groups' shares
    beyond what chance alone gives them (method of moments, by pages).
    """
    found = groups.withColumn("prior", prior).withColumn("chance", F.expr("prior * (1 - prior)")).selectExpr(
        "sum(pages * pow(good / pages - prior, 2) - chance) / sum(pages) as spread",
        "sum(pages * chance) / sum(pages) as most").first()
    low, high = PRIOR_PAGES
    strength = high if not found["spread"] or found["spread"] <= 0 else found["most"] / found["spread"] - 1
    strength = min(max(strength, low), high)
    return (groups.withColumn("share", (F.col("good") + strength * prior) / (F.col("pages") + strength))
            .withColumn("weight", F.col("pages") + strength))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """One row per host: ``good`` and ``pages`` counted, shrunk ``share`` and its upper ``bound``.

    ``outcomes`` has ``host`` and ``good``; an outcome that is null tells
    nothing and is left out.  Pages are counted per host before anything
    else, so a host with most of the pages costs no more than any other.
    """
    hosts = outcomes.where("good is not null").groupBy("host").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("pages"))
    hosts = written_table(hosts.withColumn("suffix", F.regexp_extract("host", SUFFIX, 1))
                          .withColumn("domain", F.regexp_extract("host", DOMAIN, 1)), "hosts")
    sums = [F.sum("good").alias("good"), F.sum("pages").alias("pages")]
    everything = hosts.agg(*sums).first()
    overall = everything["good"] / everything["pages"] if everything["pages"] else 0.5
    suffixes = _shrink(hosts.groupBy("suffix").agg(*sums), F.lit(overall))
    suffixes = suffixes.select("suffix", F.col("share").alias("suffix_share"))
    domains = _shrink(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix"), F.col("suffix_share"))
    domains = domains.select("domain", F.col("share").alias("domain_share"))
    hosts = _shrink(hosts.join(domains, "domain"), F.col("domain_share"))
    bound = F.col("share") + BOUND * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return hosts.select("host", "good", "pages", "share", F.least(bound, F.lit(1.0)).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict``, allow or block.

    Where no rule fits, the host's reputation decides; a host without any
    outcome is allowed.  ``share`` and ``bound`` show that reputation.
    """
    host, path = url_parts(F.col("url"))
    reputation = written_table(host_reputation(outcomes).select("host", "share", "bound"), "host-reputation")
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).join(reputation, "host", "left")
    name, verdict = match_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bound") < LEAST_GOOD_SHARE, "block").otherwise("allow")
    return parts.select("page_id", "host", "path", name.alias("rule"),
                        F.coalesce(verdict, by_host).alias("verdict"), "share", "bound")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, page_outcomes(pages))
