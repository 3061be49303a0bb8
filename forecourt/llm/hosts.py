"""Filtering pages by the reputation of their hosts, shrunk by empirical Bayes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forecourt.llm.tables import table

#: Editors' rules: verdict, host and path prefix. A host's rule also covers its subdomains.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"),
         ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(level: DataFrame, key: str, parent: str, strength: float) -> DataFrame:
    """Add the posterior rate at this level, and how many judged pages stand behind it.

    The parent's rate is the prior's mean. The prior counts as ``strength`` pages in the rate, but as
    evidence as no more than the parent has.
    """
    return level.withColumns({
        f"{key}_rate": (F.col("blocked") + F.col(f"{parent}_rate") * strength)
        / (F.col("judged") + strength),
        f"{key}_worth": F.col("judged") + F.least(F.lit(strength), F.col(f"{parent}_worth"))})


def host_reputation(pages: DataFrame, strength: float = 4.0, z: float = 1.645) -> DataFrame:
    """``host``, ``rate`` and ``bound`` from columns ``host`` and ``verdict`` (null: not judged).

    The rate of blocked pages of a host is a beta-binomial posterior. Its prior is worth
    ``strength`` pages at the rate of the host's registered domain, whose own prior is its
    suffix's rate, and that one's the rate of all judged pages. ``bound`` is the lower end of the
    posterior: the mean less ``z`` standard deviations. A host without judged pages has its
    domain's rate, and one under a suffix without any has a posterior too wide to block it.
    """
    labels = F.split("host", r"\.")
    counts = pages.groupBy("host").agg(
        F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    counts = counts.select("*", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)),
                                                     2), ".").alias("domain"),
                           F.element_at(labels, -1).alias("suffix"))
    total = [F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")]
    # one row, whatever the input's size; it says nothing certain about a suffix
    every = counts.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 1)
                        / (F.coalesce(F.sum("judged"), F.lit(0)) + 2)).alias("every_rate"),
                       F.lit(0.0).alias("every_worth"))
    suffixes = _shrunk(counts.groupBy("suffix").agg(*total).crossJoin(F.broadcast(every)),
                       "suffix", "every", strength)
    domains = _shrunk(counts.groupBy("domain", "suffix").agg(*total).join(
        suffixes.select("suffix", "suffix_rate", "suffix_worth"), "suffix"), "domain", "suffix", strength)
    hosts = _shrunk(counts.join(domains.select("domain", "domain_rate", "domain_worth"), "domain"),
                    "host", "domain", strength)
    rate, n = F.col("host_rate"), F.col("host_worth")
    return hosts.select("host", rate.alias("rate"),
                        (rate - z * F.sqrt(rate * (1 - rate) / (n + 1))).alias("bound"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, from its ``url``.

    The longest rule that fits decides. Pages that a rule decides are the judged outcomes that
    host reputations are learnt from; a page without a rule is blocked if the lower bound of its
    host's rate of blocked pages is at least ``threshold``. A url that is null or has no ``://``
    has an empty host and path, which share one reputation. Repeated rows are each judged.
    """
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = _lower(F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumn("found", _rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "found.rule", "found.verdict")
    bounds = host_reputation(judged).select("host", "bound")
    learnt = F.when(F.col("bound") >= threshold, "block").otherwise("allow")
    return judged.join(bounds, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or by its host's reputation."""
    return judge_pages(table(spark, folder, "pages"))
