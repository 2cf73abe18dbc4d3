"""Filter URLs by explicit rules, falling back to an empirical-Bayes host reputation.

A host's bad-page rate is modelled as beta-distributed around its registered domain's rate, the
domain's around its public suffix's, and the suffix's around the crawl-wide rate. The prior strength
at each level is estimated from the labels. A host with many labels is scored mostly on its own
data, while a new host's estimate shrinks towards that of related hosts. A host is blocked only if
the lower bound of its posterior rate exceeds the threshold.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.operators.joins import look_up
from secondcart.operators.reshape import small_table
from secondcart.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass a full list where accuracy matters.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
    ),
    *("com.cn", "com.mx", "com.tr", "gov.uk", "org.uk", "blogspot.com", "github.io"),
)

# Ordered from the leaves to the single root node.
_HIERARCHY_LEVELS = ("site", "domain", "suffix", "crawl")

# Prior strength as a pseudo-count of pages. The default applies when the labels are uninformative.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1_000.0


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class HostReputation:
    """A fitted model: total and bad page counts, crawl-wide and per node, and prior strengths."""

    crawl: tuple[float, float]
    evidence: Mapping[str, DataFrame]
    strengths: Mapping[str, float]
    suffixes: Collection[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, suffixes: Collection[str] = PUBLIC_SUFFIXES
    ) -> HostReputation:
        """Fit the model on rows of ``url`` and boolean ``is_bad``, ignoring null labels."""
        labelled = outcomes.filter("is_bad IS NOT NULL").groupBy(
            extract_host("url").alias("host")
        )
        host_counts = labelled.agg(
            F.count("*").alias("pages"), F.count_if("is_bad").alias("bad")
        )
        nodes = _with_host_hierarchy(host_counts, suffixes).withColumn(
            "share", F.lit(1.0)
        )
        weighted_sums = [
            F.sum(F.col(name) * F.col("share")).alias(name) for name in ("pages", "bad")
        ]
        evidence, strengths = {}, {}
        for depth, (level, parent) in enumerate(itertools.pairwise(_HIERARCHY_LEVELS)):
            nodes = materialize(
                nodes.groupBy(*_HIERARCHY_LEVELS[depth:]).agg(*weighted_sums),
                f"{level}-outcomes",
            )
            evidence[level] = nodes.select(level, "pages", "bad")
            strengths[level] = _estimate_prior_strength(nodes, parent)
            nodes = nodes.withColumn(
                "share", _page_weight(F.col("pages"), strengths[level])
            )
        return cls(
            tuple(nodes.agg(*weighted_sums).fillna(0.0).first()),
            evidence,
            strengths,
            suffixes,
        )

    def rate(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return ``labelled_pages``, posterior ``bad_rate`` and ``bad_rate_bound`` per ``host``.

        The bound is Wilson's approximation to the posterior's lower quantile at ``confidence``.
        """
        if not 0.5 <= confidence < 1:
            raise ValueError(
                f"confidence must be from 0.5 to below 1, not {confidence}"
            )
        df = _with_host_hierarchy(hosts.select("host"), self.suffixes)
        df = df.withColumns(
            dict(zip(("crawl_pages", "crawl_bad"), map(F.lit, self.crawl)))
        )
        for level, nodes in self.evidence.items():
            count_cols = [f"{level}_pages", f"{level}_bad"]
            df = look_up(df, nodes.toDF(level, *count_cols), level).fillna(
                0.0, count_cols
            )

        mean, weight = F.col("bad_rate"), F.col("weight")
        df = df.withColumns({"bad_rate": F.lit(0.5), "weight": F.lit(2.0)})
        for level, child in zip(
            _HIERARCHY_LEVELS[::-1], [*_HIERARCHY_LEVELS[-2::-1], None]
        ):
            prior_weight = weight
            pages = F.col(f"{level}_pages")
            bad_pages = F.col(f"{level}_bad")
            if strength := self.strengths.get(level):
                # Uncertainty in the parent's rate adds to the variance of its children's prior.
                prior_weight = strength * weight / (strength + weight + 1)
            if child:
                # Exclude the child's own pages from its prior to avoid double counting.
                page_weight = _page_weight(
                    F.col(f"{child}_pages"), self.strengths[child]
                )
                pages -= page_weight * F.col(f"{child}_pages")
                bad_pages -= page_weight * F.col(f"{child}_bad")
            total_weight = prior_weight + pages
            posterior = {
                "bad_rate": (mean * prior_weight + bad_pages) / total_weight,
                "weight": total_weight,
            }
            df = df.withColumns(posterior)

        z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (weight + 1)
        margin = F.sqrt(z2_over_n * mean * (1 - mean) + z2_over_n * z2_over_n / 4)
        lower_bound = (mean + z2_over_n / 2 - margin) / (1 + z2_over_n)
        return df.select(
            "host",
            F.col("site_pages").cast("long").alias("labelled_pages"),
            mean,
            F.greatest(lower_bound, F.lit(0.0)).alias("bad_rate_bound"),
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        max_bad_rate: float = 0.5,
        confidence: float = 0.95,
    ) -> DataFrame:
        """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host rates.

        The longest matching rule applies, and block rules win ties. If none matches, ``rule`` is
        null and the page is blocked if its host's lower bound exceeds ``max_bad_rate``. A null or
        malformed ``url`` maps to the empty host, which is scored like any other. Without labels,
        only rules block pages.
        """
        url_parts = extract_host("url").alias("host"), extract_path("url").alias("path")
        parsed_pages = pages.select("page_id", *url_parts)
        hosts = materialize(parsed_pages.select("host").distinct(), "hosts")
        host_ratings = self.rate(hosts, confidence).join(
            _rules_by_host(hosts, rules), "host", "left"
        )
        matching_rules = F.filter(
            "rules", lambda rule: F.startswith(F.col("path"), rule["path"])
        )
        reputation_verdict = F.when(
            F.col("bad_rate_bound") > max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        return (
            look_up(parsed_pages, materialize(host_ratings, "host-ratings"), "host")
            .withColumn("best", F.array_max(matching_rules))
            .select(
                *("page_id", "host", "path"),
                F.concat("best.host", "best.path").alias("rule"),
                F.coalesce("best.verdict", reputation_verdict).alias("verdict"),
                *("labelled_pages", "bad_rate", "bad_rate_bound"),
            )
        )


def _domain_suffixes(hostname: Column, max_labels: int) -> Column:
    """Return the suffixes of ``hostname`` with up to ``max_labels`` labels, shortest first."""
    suffixes = (
        F.substring_index(hostname, ".", -count) for count in range(1, max_labels + 1)
    )
    return F.array_distinct(F.array(*suffixes))


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``_HIERARCHY_LEVELS`` columns. A site is a host without userinfo, port or trailing dot."""
    site = F.col("site")
    candidates = _domain_suffixes(
        site, max((suffix.count(".") for suffix in suffixes), default=0) + 2
    )
    match_indices = F.transform(
        candidates,
        lambda candidate, i: F.when(candidate.isin(*suffixes), i).otherwise(0),
    )
    is_ip_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    suffix, domain = (
        F.get(candidates, F.array_max(match_indices) + offset) for offset in (0, 1)
    )
    sites = hosts.withColumn("site", F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", ""))
    return sites.withColumns(
        {
            "domain": F.coalesce(F.when(~is_ip_address, domain), site),
            "suffix": F.when(is_ip_address, "").otherwise(suffix),
            "crawl": F.lit(True),
        }
    )


def _page_weight(pages: Column, strength: float) -> Column:
    """Return a page's weight in the parent's estimate, discounted for within-node correlation."""
    return (strength + 1) / (strength + pages)


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial concentration from sibling variance by the method of moments."""
    pages, bad_pages = F.col("pages"), F.col("bad")
    total = F.sum(pages)
    rate = F.sum(bad_pages) / F.sum(pages)
    dof = F.count("*") - 1
    variance = rate * (1 - rate)
    parent_stats = nodes.groupBy(parent).agg(
        (F.sum(bad_pages * bad_pages / pages) - total * rate * rate).alias("observed"),
        (variance * dof).alias("by_chance"),
        (variance * (total - F.sum(pages * pages) / total - dof)).alias("at_most"),
    )
    observed, expected, max_excess = parent_stats.agg(
        *map(F.sum, parent_stats.columns[1:])
    ).first()
    if max_excess is None or max_excess < 1:
        return _DEFAULT_STRENGTH
    correlation = max((observed - expected) / max_excess, 1 / (_MAX_STRENGTH + 1))
    return max(1 / correlation - 1, _MIN_STRENGTH)


def _rules_by_host(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Collect the ``rules`` that match each host, as structs that sort by precedence."""
    rows = {(len(r.host + r.path), r.verdict, r.host.lower(), r.path) for r in rules}
    schema = "length int, verdict string, host string, path string"
    rules_df = small_table(hosts.sparkSession, rows, schema).select(
        F.struct("*").alias("rule")
    )
    max_labels = max((rule.host.count(".") for rule in rules), default=0) + 1
    return (
        hosts.select(
            "host", F.explode(_domain_suffixes(F.col("host"), max_labels)).alias("tail")
        )
        .join(rules_df, F.col("tail") == F.col("rule.host"))
        .groupBy("host")
        .agg(F.collect_list("rule").alias("rules"))
    )
