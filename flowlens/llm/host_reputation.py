"""Judge urls by short rule lists and, where no rule fits, by their host's reputation.

A host's reputation is the share of junk among its pages, measured on their
html, so the pages to be judged don't vote for their own host.  Hosts with few
pages say little on their own, so each level lends its rate to the next as
a beta prior: suffix to registered domain, domain to host.  How much a prior
counts is estimated from the data: the more the rates of a level differ from
their parents', the less it weighs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.quality import RULES as SHARES
from flowlens.llm.quality import measured
from flowlens.llm.text_columns import ascii_lower
from flowlens.session import stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: What isn't text of a page: scripts, styles, menus, comments, tags and character codes.
MARKUP = r"(?is)<(script|style|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?[a-z0-9]{1,31};"
#: Pages with fewer words say nothing about their host.
LEAST_WORDS = 20
#: (verdict, host and path)
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (verdict, rule), or null.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(slash + rule_path)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict:string,rule:string>")


def _shrunk(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``a`` and ``b``, the beta posterior of each child's rate given its parent's mean rate.

    The prior's weight comes from the spread of the children's rates around
    their parents' beyond what chance gives (method of moments).
    """
    every = children.join(parents.select(key, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")), key)
    both = every.where("n > 0")
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) / F.col("n")) / F.sum(chance) - 1
    share = F.least(F.greatest(spread / F.greatest(F.avg("n") - 1, F.lit(1.0)), F.lit(0.01)), F.lit(0.5))
    weight = both.agg(F.coalesce(1 / share - 1, F.lit(1.0)).alias("weight"))
    prior = F.col("weight") * F.col("mean")
    return every.crossJoin(F.broadcast(weight)).select(
        *children.columns,
        (prior + F.col("bad")).alias("a"),
        (F.col("weight") - prior + F.col("n") - F.col("bad")).alias("b"),
    )


def host_posteriors(outcomes: DataFrame) -> DataFrame:
    """Per ``host``: ``a`` and ``b`` of the beta posterior of its blocked share.

    ``outcomes`` has ``host`` and ``blocked`` (boolean), one row per page; null
    tells nothing.  A host about which nothing is known gets what its domain
    lends it, and is left out if nothing is known about that either.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("blocked").alias("n"), F.count_if("blocked").alias("bad")
    ).select(
        F.substring_index("host", ".", -1).alias("suffix"), F.substring_index("host", ".", -2).alias("domain"), "*"
    )
    hosts = stored(hosts, "host-outcomes")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    every = suffixes.agg((F.sum("bad") + 0.5).alias("a"), (F.sum("n") - F.sum("bad") + 0.5).alias("b"))
    suffixes = stored(_shrunk(suffixes.withColumn("all", F.lit(1)), every.withColumn("all", F.lit(1)), "all"), "suffix-rates")
    domains = stored(_shrunk(domains, suffixes, "suffix"), "domain-rates")
    return _shrunk(hosts, domains.where("n > 0").select("domain", "a", "b"), "domain").select("host", "a", "b")


def junk_outcomes(pages: DataFrame) -> DataFrame:
    """``host`` and ``blocked`` of each page of ``host`` and ``html`` that has enough text to tell.

    A page is junk if more than 30% of its words repeat within it, or if more
    than 10% of its characters are symbols.
    """
    texts = pages.select("host", F.regexp_replace("html", MARKUP, " ").alias("text"))
    m = F.col("m")
    junk = (SHARES["repeated_words"](m) > 0.3) | (SHARES["symbols"](m) > 0.1)
    return measured(texts, ["host"]).where(m.n_words >= LEAST_WORDS).select("doc.host", junk.alias("blocked"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    max_blocked: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_at_least``.

    A page that a rule fits takes the rule's verdict.  Any other is blocked if
    the lower posterior bound of its host's blocked share (the mean less
    ``deviations`` standard deviations) exceeds ``max_blocked``.  The outcomes
    are :func:`junk_outcomes`; without a column ``html`` they are the verdicts
    of the pages that a rule fits.  A host without outcomes is judged by
    its domain's, and allowed if that has none.  A null url, or one without ``://``, has empty host and path, and
    is allowed unless such pages are mostly junk.  Repeated rows are judged each by itself;
    other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = ascii_lower(F.regexp_extract(url, URL, 1)), F.regexp_extract(url, URL, 2)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("found")
    )
    if "html" in pages.columns:
        outcomes = junk_outcomes(pages.select(host.alias("host"), "html"))
    else:
        outcomes = judged.where("found IS NOT NULL").select("host", (F.col("found.verdict") == "block").alias("blocked"))
    unknown = judged.where("host <> ''").select("host", F.lit(None).cast("boolean").alias("blocked"))
    posteriors = host_posteriors(outcomes.unionByName(unknown))
    a, b = F.col("a"), F.col("b")
    bound = a / (a + b) - deviations * F.sqrt(a * b / (a + b + 1)) / (a + b)
    reputation = stored(posteriors.select("host", bound.alias("blocked_at_least")), "host-reputation")
    return judged.join(reputation, "host", "left").select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(F.col("blocked_at_least") > max_blocked, "block").otherwise("allow")).alias(
            "verdict"
        ),
        "blocked_at_least",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
