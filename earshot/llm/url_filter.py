"""Allow or block web pages by URL, using explicit rules and falling back to host reputation.

Reputation is the share of bad pages, estimated by empirical Bayes. A host's labelled pages update
a beta prior centred on the rest of its registered domain. The domain estimate is shrunk towards
the rest of its suffix, and the suffix estimate towards the global mean. Each prior's weight is
estimated from the variance between members of that level. A host is blocked only if the lower
bound of its posterior exceeds the threshold, so a few bad pages are not enough to block a host,
while a new host on a bad domain is still blocked.

Edge cases: a null URL or one without `://` has an empty host and path. It matches no rule, and all
such pages share one reputation. A null outcome is treated as unlabelled, and without labels only
rules can block. Blocking rules win ties between matches of equal length. URL length is unlimited.
Each input row produces one output row and is counted separately, even if its id is null or
duplicated. Empty input produces empty output.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from earshot.operators.joins import materialize_lookup, join_summary
from earshot.workspace import eager_checkpoint

ALLOW, BLOCK = "allow", "block"

# The most common public suffixes that have more than one label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Minimum, default and maximum prior weight, as a pseudo-count of pages.
_WEAKEST, _USUAL, _STRONGEST = 1.0, 10.0, 1000.0


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to pages on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.com/de/`."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate for rows whose `host` and `path` match this rule."""
        dotted_host = concat(lit("."), "host")
        return dotted_host.endswith(f".{self.host}") & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlFilter:
    """Applies the longest matching rule in `rules`, falling back to host reputation.

    A host is blocked if, with probability `confidence`, over `max_bad_share` of its pages are bad.
    A host's suffix is its last label, unless it ends in one of the `compound_suffixes`.
    """

    rules: Sequence[UrlRule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES

    def judge(self, pages: DataFrame) -> DataFrame:
        """Assign a verdict to each row of `page_id`, `url` and `is_bad` (null if unlabelled).

        Returns `page_id`, `host`, `path`, the matching `rule`, the `verdict`, and the host's
        posterior mean `bad_share` with its `lower_bound`.
        """
        parsed = pages.select("page_id", *_parse_host_and_path(col("url")), "is_bad")
        scored = parsed.join(materialize_lookup(self.reputations(parsed)), "host")
        reputation_verdict = when(
            col("lower_bound") > self.max_bad_share, BLOCK
        ).otherwise(ALLOW)
        return scored.withColumn("fit", self._longest_fit()).select(
            "page_id",
            "host",
            "path",
            col("fit")[0].alias("rule"),
            coalesce(col("fit")[1], reputation_verdict).alias("verdict"),
            "bad_share",
            "lower_bound",
        )

    def reputations(self, outcomes: DataFrame) -> DataFrame:
        """Estimate `bad_share` and `lower_bound` per host from rows of `host` and `is_bad`."""
        hosts = outcomes.groupBy("host").agg(
            count("is_bad").alias("host_pages"), count_if("is_bad").alias("host_bad")
        )
        hosts = eager_checkpoint(
            hosts.withColumns(self._ancestors(col("host"))).hint("rebalance")
        )
        domains, host_weight = _roll_up(hosts, "host", "domain", "suffix", "web")
        suffixes, domain_weight = _roll_up(domains, "domain", "suffix", "web")
        web, suffix_weight = _roll_up(suffixes, "suffix", "web")
        page_count, bad_count = web.agg(F.sum("web_pages"), F.sum("web_bad")).first()

        # Use leave-one-out priors to avoid double-counting each member's own pages.
        mean = lit(((bad_count or 0) + 1) / ((page_count or 0) + 2))
        for level, weight, child_level, child_weight in (
            ("suffix", suffix_weight, "domain", domain_weight),
            ("domain", domain_weight, "host", host_weight),
        ):
            child_pages, child_bad = _effective_counts(child_level, child_weight)
            page_count = col(f"{level}_pages") - child_pages
            bad_count = col(f"{level}_bad") - child_bad
            mean = (bad_count + weight * mean) / (page_count + weight)
        concentration = col("host_pages") + host_weight
        hierarchy = join_summary(domains.drop("web"), suffixes.drop("web"), "suffix")
        posteriors = join_summary(hosts.drop("suffix"), hierarchy, "domain").withColumn(
            "bad_share",
            F.round((col("host_bad") + host_weight * mean) / concentration, 9),
        )
        bound = beta_lower_bound(col("bad_share"), concentration, self.confidence)
        return posteriors.select(
            "host", "bad_share", F.round(bound, 9).alias("lower_bound")
        )

    def _longest_fit(self) -> Column:
        """Return the name and verdict of the longest matching rule, or null if none matches."""
        ranked = sorted(
            self.rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
        matches = (when(rule.fits(), lit([rule.name, rule.verdict])) for rule in ranked)
        return coalesce(*matches, lit(None).cast("array<string>"))

    def _ancestors(self, host: Column) -> dict[str, Column]:
        """Extract the registered `domain` and `suffix`. An IP address is a domain with no suffix."""
        hostname = regexp_replace(
            substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
        is_ip_address = hostname.rlike(r"\A([0-9.]*|\[.*\])\z")
        compound_pattern = "".join(
            f"{re.escape(suffix)}|" for suffix in self.compound_suffixes
        )
        suffix = regexp_extract(hostname, rf"(?<![^.])({compound_pattern}[^.]*+)\z", 0)
        domain = regexp_extract(
            hostname, rf"(?<![^.])([^.]++\.)?({compound_pattern}[^.]*+)\z", 0
        )
        return {
            "domain": when(is_ip_address, hostname).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "web": lit(""),
        }


def beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution at the given `confidence`.

    `concentration` is alpha + beta. Uses Wilson's approximation, which needs no special functions
    and stays within [0, 1].
    """
    scaled_z_sq = NormalDist().inv_cdf(confidence) ** 2 / (concentration + 1)
    margin = sqrt(scaled_z_sq * mean * (1 - mean) + scaled_z_sq**2 / 4)
    return greatest((mean + scaled_z_sq / 2 - margin) / (1 + scaled_z_sq), lit(0.0))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def _effective_counts(level: str, weight: float) -> tuple[Column, Column]:
    """Return the effective total and bad page counts that a member contributes to its parent.

    Pages within a member are correlated, so its effective sample size is at most `weight + 1`.
    """
    page_count = col(f"{level}_pages")
    bad_count = col(f"{level}_bad")
    scale = (weight + 1) / (weight + page_count)
    return scale * page_count, scale * bad_count


def _roll_up(
    members: DataFrame, level: str, parent: str, *ancestors: str
) -> tuple[DataFrame, float]:
    """Return effective counts aggregated by `parent`, and the prior weight for its members."""
    weight = _prior_weight(members, level, parent)
    page_count, bad_count = _effective_counts(level, weight)
    parents = members.groupBy(parent).agg(
        *(F.min(name).alias(name) for name in ancestors),
        F.sum(page_count).alias(f"{parent}_pages"),
        F.sum(bad_count).alias(f"{parent}_bad"),
    )
    return eager_checkpoint(parents), weight


def _prior_weight(members: DataFrame, level: str, parent: str) -> float:
    """Estimate the beta prior's weight by the method of moments.

    Uses the variance between and within each parent's members. A member's `weight` saturates with
    its page count, so no large member dominates the estimate (Kleinman, 1973).
    """
    page_count = col(f"{level}_pages").cast("double")
    bad_count = col(f"{level}_bad").cast("double")
    share = bad_count / page_count
    weight = page_count / (page_count + _USUAL)
    parent_stats = (
        members.filter(page_count > 0)
        .groupBy(parent)
        .agg(
            (count("*") - 1).alias("siblings"),
            (
                F.sum(weight * share**2) - F.sum(weight * share) ** 2 / F.sum(weight)
            ).alias("between"),
            (F.sum(weight) - F.sum(weight**2) / F.sum(weight)).alias(
                "per_member_variance"
            ),
            (
                F.sum(weight / page_count)
                - F.sum(weight**2 / page_count) / F.sum(weight)
            ).alias("per_page_variance"),
            F.sum(weight * share * (1 - share)).alias("within"),
            F.sum(weight * (1 - 1 / page_count)).alias("freedom"),
        )
    )
    sums = parent_stats.filter(col("siblings") > 0).drop(parent).groupBy().sum().first()
    dof_between, ss_between, member_coef, page_coef, ss_within, dof_within = (
        value or 0 for value in sums
    )
    if dof_between < 2 or dof_within < 1:
        return _USUAL
    page_variance = ss_within / dof_within
    member_variance = (ss_between - page_coef * page_variance) / member_coef
    if member_variance * _STRONGEST <= page_variance:
        return _STRONGEST
    return round(max(page_variance / member_variance, _WEAKEST), 6)
