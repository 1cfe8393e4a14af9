"""URL filtering by allow/block rules and host reputation, using only DataFrame operations.

A host's bad-page rate has a beta prior centred on the estimate for its registered domain. Domains
are likewise shrunk towards their public suffix, and suffixes towards the global rate. The prior
strength at each level is estimated from the data. A host with few labelled pages therefore stays
close to its domain's reputation, while one with many is scored mostly on its own pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from quern.llm.rows import text_or_empty
from quern.operators.joins import lookup_join
from quern.sources.tables import snapshot

RULE_SCHEMA = "verdict string, host string, path string"
# Common two-label public suffixes; for all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "org.uk",
)
# Minimum and maximum prior strength, in pages.
PRIOR_PAGES_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class ReputationPolicy:
    """Blocks a host whose bad-page rate exceeds ``max_bad_share`` at the given ``confidence``."""

    max_bad_share: float = 0.4
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def parse_url_parts() -> dict[str, Column]:
    """Parse ``url`` into an ASCII-lowercased ``host`` and a ``path``, both empty if no ``://``."""
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and reputation.

    ``outcomes`` has a ``url`` and a boolean ``bad``; ``rules`` has ``RULE_SCHEMA``. A rule matches
    its host and all subdomains by path prefix. The longest matching rule takes precedence, with
    block over allow on a tie. If no rule matches, host reputation determines the verdict. A rule
    with a null path matches every path; rules with any other null field are ignored. A null or
    malformed URL has an empty host. Pages are classified independently, so null and duplicate ids
    are preserved; other columns are ignored.
    """
    parsed = pages.select("page_id", "url").withColumns(parse_url_parts()).drop("url")
    reputation = compute_host_reputation(parsed.select("host"), outcomes, policy)
    hosts = snapshot(reputation.join(_rules_by_host(reputation, rules), "host", "left"))

    best_rule = array_max(
        F.filter("rules", lambda rule: startswith("path", rule["path"]))
    )
    fallback = when(col("bad_share_bound") > policy.max_bad_share, "block").otherwise(
        "allow"
    )
    return lookup_join(parsed, hosts, "host").select(
        "page_id",
        "host",
        "path",
        best_rule["name"].alias("rule"),
        coalesce(best_rule["verdict"], fallback).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def compute_host_reputation(
    hosts: DataFrame, outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the posterior mean ``bad_share`` and its lower bound per ``host`` in either table.

    The bound uses a normal approximation to the posterior. Null outcomes are skipped. If there are
    no outcomes, all hosts get the uniform prior, whose bound blocks nothing.
    """
    bad = col("bad").cast("int")
    observed = outcomes.select(
        parse_url_parts()["host"].alias("host"), bad.alias("bad")
    )
    last_two_labels = substring_index("host", ".", -2)
    has_two_label_suffix = last_two_labels.isin(list(policy.two_label_suffixes))
    counts = snapshot(
        observed.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(count("bad").alias("pages"), zeroifnull(F.sum("bad")).alias("bad"))
        .withColumns(
            {
                "suffix": when(has_two_label_suffix, last_two_labels).otherwise(
                    substring_index("host", ".", -1)
                ),
                "domain": when(
                    has_two_label_suffix, substring_index("host", ".", -3)
                ).otherwise(last_two_labels),
            }
        )
    )
    total_pages, total_bad = counts.agg(F.sum("pages"), F.sum("bad")).first()
    global_rate = lit(((total_bad or 0) + 1) / ((total_pages or 0) + 2))

    def sum_counts_by(*keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )

    estimates = _apply_shrinkage(
        sum_counts_by("suffix").withColumn("prior", global_rate)
    )
    for parent, level in [("suffix", "domain"), ("domain", "host")]:
        priors = estimates.select(parent, col("bad_share").alias("prior"))
        estimates = _apply_shrinkage(
            lookup_join(sum_counts_by(parent, level), priors, parent)
        )

    bad_share = col("bad_share")
    stddev = sqrt(bad_share * (1 - bad_share) / (col("weight") + 1))
    bound = greatest(
        bad_share - NormalDist().inv_cdf(policy.confidence) * stddev, lit(0.0)
    )
    return estimates.select("host", bad_share, bound.alias("bad_share_bound"))


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and ``bad`` flag of each page whose article matches a labelled document.

    Annotators label texts rather than pages, so the join key is a hash of the alphanumeric content.
    A text is bad if most of its labels mark it as toxic or low quality.
    """

    def content_key(text: Column) -> Column:
        alphanumeric = regexp_replace(text, r"[^\p{L}\p{N}]+", "")
        return nullif(xxhash64(coalesce(alphanumeric, lit(""))), xxhash64(lit("")))

    article = regexp_extract("html", r"(?is)<article\b[^>]*>(.*?)(?:</article>|\z)", 1)
    body = regexp_replace(article, r"(?is)<h1\b[^<]*</h1>|<[^<>]*>|&#?\w+;", "")
    is_bad = ((col("toxic") == 1) | (col("quality") == 0)).cast("int")
    content_labels = snapshot(
        docs.select("doc_id", content_key(col("text")).alias("content"))
        .join(labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad")), "doc_id")
        .groupBy("content")
        .agg((avg("bad") > 0.5).alias("bad"))
    )
    articles = snapshot(pages.select("url", content_key(body).alias("content")))
    return articles.join(content_labels, "content").select("url", "bad")


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _apply_shrinkage(groups: DataFrame) -> DataFrame:
    """Add each group's posterior ``bad_share`` and its ``weight`` in pages.

    Under a beta-binomial model the squared error of ``bad`` is ``1 + (pages - 1) rho`` times the
    binomial variance. Solving that over all groups gives the prior strength, ``1 / rho - 1``.
    """
    pages = col("pages")
    bad = col("bad")
    prior = col("prior")
    dispersion = (bad - pages * prior) ** 2 / (pages * prior * (1 - prior))
    rho = (
        groups.filter(pages > 1)
        .agg(F.sum(dispersion - 1) / F.sum(pages - 1))
        .first()[0]
    )
    min_strength, max_strength = PRIOR_PAGES_BOUNDS
    strength = (
        min_strength
        if rho is None
        else max(1 / max(rho, 1 / (max_strength + 1)) - 1, min_strength)
    )
    weight = pages + round(strength, 6)
    posterior = {
        "bad_share": (bad + (weight - pages) * prior) / weight,
        "weight": weight,
    }
    return snapshot(groups.withColumns(posterior))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``host`` and its parent domains.

    Rule structs compare by precedence, so the maximum has the highest priority.
    """
    scope = _ascii_lower(col("host"))
    path = text_or_empty("path")
    name = concat(scope, path).alias("name")
    rule = struct(length(name).alias("length"), "verdict", name, path.alias("path"))
    valid_rules = (
        rules.filter(col("verdict").isin("allow", "block"))
        .select(scope, rule)
        .distinct()
    )
    ancestors = transform(
        sequence(lit(1), size(split("host", r"\."))),
        lambda n_labels: call_function("substring_index", "host", lit("."), -n_labels),
    )
    host_scopes = hosts.select("host", explode(ancestors).alias("scope"))
    matched = lookup_join(
        host_scopes, snapshot(valid_rules.toDF("scope", "rule")), "scope", "inner"
    )
    return matched.groupBy("host").agg(collect_list("rule").alias("rules"))
