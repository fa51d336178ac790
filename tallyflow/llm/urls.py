"""Filter pages by URL, applying explicit rules first and falling back to the host's reputation in the link graph.

Trust propagates from trusted seed hosts along links, as personalised PageRank (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates backwards from blocked seeds to the hosts that link to them (Krishnan and
Raj, "Web Spam Detection with Anti-Trust Rank", 2006). A host is blocked if its distrust is high and exceeds its trust.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyflow.llm.columns import or_empty, pack_row
from tallyflow.storage import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, pill, advertising and spam sites, matched as whole tokens of the host name.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "trust", "distrust")


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    damping: float = 0.85
    steps: int = 20
    """Maximum number of hops over which a seed's score propagates."""
    min_distrust: float = 0.01
    """Minimum distrust to block a host. Each seed contributes a total mass of 1, so graph size does not affect it."""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add each page's ``host``, ``path``, matched ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    ``pages`` has ``url`` and ``html`` columns. The longest matching rule applies, with ties going to the first listed.
    If no rule matches, ``rule`` is null and the host's reputation determines the verdict. ``seeds`` has ``host`` and
    ``verdict`` columns, and defaults to the output of ``select_seed_hosts``.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Hosts unreachable from any seed are
    also allowed. A page with null HTML has no links. Duplicate rows are each classified, and their links count each
    time. Existing columns with the output names are replaced.
    """

    def compute_host_scores() -> DataFrame:
        return rank_hosts(
            build_host_graph(pages),
            select_seed_hosts(pages, rules) if seeds is None else seeds,
            config,
        )

    # Materialize so that Spark can broadcast the scores if they are small, or else split skewed partitions in the join.
    host_scores = materialize_result(pages.sparkSession, compute_host_scores)
    parsed_df = pages.select(
        pack_row(pages, *_OUTPUT_COLUMNS), *_parse_host_and_path()
    ).withColumn("ruling", _longest_matching_rule(rules))
    return parsed_df.join(host_scores, "host", "left").select(
        "row.*",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", "verdict", lit(ALLOW)).alias("verdict"),
        *[coalesce(score, lit(0.0)).alias(score) for score in ("trust", "distrust")],
    )


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Count the ``pages`` on each ``source`` host that link to each ``target`` host, excluding self-links."""
    host, _ = _parse_host_and_path()
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINKED_HOST)), _ascii_lower)
    )
    links = pages.select(host.alias("source"), explode(targets).alias("target"))
    return (
        links.filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(count("*").alias("pages"))
    )


def select_seed_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Return the hosts whose ``verdict`` can be determined without the link graph.

    A host is blocked if its name contains a suspect word or the rules block most of its pages. Otherwise it is trusted
    if the rules allow more of its pages than they block.
    """
    parsed_df = (
        pages.select(*_parse_host_and_path())
        .filter("host <> ''")
        .withColumn("ruled", _longest_matching_rule(rules)["verdict"])
    )
    num_blocked, num_allowed = (
        count_if(col("ruled") == verdict) for verdict in (BLOCK, ALLOW)
    )
    is_suspect = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(suspect_words)).cast("array<string>")
    )
    verdict = when(is_suspect | (2 * num_blocked > count("*")), BLOCK).when(
        num_allowed > num_blocked, ALLOW
    )
    return parsed_df.groupBy("host").agg(verdict.alias("verdict")).dropna()


def rank_hosts(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute the ``trust``, ``distrust`` and ``verdict`` of every host reachable from a seed.

    ``links`` is the output of ``build_host_graph``. A seed keeps its own verdict, and is blocked if it has conflicting
    verdicts. Both scores propagate in the same join, one hop per iteration, and each iteration is materialized.
    Mass that reaches a dangling host is not redistributed.
    """
    valid_seeds = seeds.filter(col("verdict").isin(ALLOW, BLOCK))
    seeds = materialize(
        valid_seeds.groupBy("host").agg(
            bool_or(col("verdict") == BLOCK).alias("against")
        )
    )
    transitions = materialize(_transition_weights(materialize(links), config.damping))
    mass_by_hop = [seeds.withColumn("mass", lit(1 - config.damping))]
    while len(mass_by_hop) <= config.steps and not mass_by_hop[-1].isEmpty():
        contributions = (
            mass_by_hop[-1]
            .join(transitions, ["host", "against"])
            .groupBy(col("next").alias("host"), "against")
        )
        mass_by_hop.append(
            materialize(
                contributions.agg(F.sum(col("mass") * col("share")).alias("mass"))
            )
        )

    def sum_mass(name: str, is_distrust: bool) -> Column:
        # Round so that floating-point summation order cannot change a verdict.
        return F.round(
            F.sum(when(col("against") == is_distrust, col("mass")).otherwise(0.0)), 12
        ).alias(name)

    scores = (
        reduce(DataFrame.union, mass_by_hop)
        .groupBy("host")
        .agg(sum_mass("trust", False), sum_mass("distrust", True))
    )
    is_distrusted = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    verdict = when(coalesce("against", is_distrusted), BLOCK).otherwise(ALLOW)
    return scores.join(seeds, "host", "left").select(
        "host", "trust", "distrust", verdict.alias("verdict")
    )


def _transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of mass passed from ``host`` to ``next``, for forward and reverse (``against``) links."""
    bidirectional_links = links.selectExpr(
        "stack(2, source, target, false, target, source, true) AS (host, next, against)",
        "pages",
    )
    totals = materialize(
        bidirectional_links.groupBy("host", "against").agg(
            F.sum("pages").alias("all_pages")
        )
    )
    weight = damping * col("pages") / col("all_pages")
    return bidirectional_links.join(totals, ["host", "against"]).select(
        "host", "against", "next", weight.alias("share")
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching the row's host and path, or null if none matches."""
    rule_matches = [
        when(
            col("host").rlike(rf"(\A|\.){re.escape(rule.host)}\z")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
