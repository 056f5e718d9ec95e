"""Classify URLs with allow and block rules, falling back to link-based host reputation.

Rules classify the URLs they match and also seed two personalized PageRanks over the host link graph.
Trust propagates forward from allowed hosts, since good sites endorse the sites they link to.
Distrust propagates backward from blocked hosts, since linking to a bad site is a negative signal.
A host is blocked if its distrust reaches a threshold and exceeds its trust.

This module uses only built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    exists,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from tripline.operators.frames import checkpoint, checkpoint_with_metrics, union_all
from tripline.operators.joins import lookup_join

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
)
_ITERATIONS_PER_SUM = 8


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(path: Column) -> Column:
    """Return the longest of a host's ``rules`` that matches ``path``. Ties prefer the longer host, then block."""
    return array_max(F.filter("rules", lambda rule: path.startswith(rule["path"])))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules that apply to each host, including those of its parent domains."""
    rules, metrics = checkpoint_with_metrics(
        rules.where("host != '' AND verdict IN ('allow', 'block')").select(
            _lower_ascii(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        ),
        labels=r"coalesce(max(array_size(split(domain, '\\.'))), 1)",
    )
    rules_by_domain = rules.groupBy("domain").agg(
        expr(
            "collect_set(struct(length(domain || path) AS length, length(domain) AS depth, verdict, path,"
            " domain || path AS name)) AS rules"
        )
    )
    suffixes = f"transform(sequence(1, {metrics['labels']}), n -> substring_index(host, '.', -n))"
    domains = hosts.selectExpr("host", f"explode(array_distinct({suffixes})) AS domain")
    matched = lookup_join(domains, rules_by_domain, ["domain"], "inner")
    return matched.groupBy("host").agg(expr("flatten(collect_list(rules)) AS rules"))


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each host's ``trust`` and ``distrust`` scores, where every seed starts with a mass of 1.

    ``edges`` holds distinct links from a ``source`` to a ``target`` host. ``seeds`` has a ``host`` and a
    ``trusted`` flag. A score sums the mass received over walks of any length; each iteration propagates only
    the previous iteration's delta. Dangling nodes do not redistribute mass. Iteration stops once the remaining
    mass, even if it all reached one host, is below ``tolerance``. Damping guarantees convergence.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"a damping of {damping} never settles to a tolerance of {tolerance}"
        )
    transitions = edges.selectExpr(
        "TRUE AS trusted", "source AS host", "target AS next"
    ).unionByName(
        edges.selectExpr("FALSE AS trusted", "target AS host", "source AS next")
    )
    join_keys = ["trusted", "host"]
    degrees = checkpoint(
        transitions.groupBy(*join_keys).agg(expr("count(*) AS degree"))
    )
    contribution = (damping * col("mass") / col("degree")).alias("share")
    delta = seeds.select(*join_keys, lit(1.0).alias("mass"))
    deltas, residual_bound = [delta], math.inf
    while residual_bound >= tolerance:
        contributions = delta.join(degrees, join_keys).select(*join_keys, contribution)
        delta, metrics = checkpoint_with_metrics(
            lookup_join(transitions, contributions, join_keys, "inner")
            .groupBy("trusted", col("next").alias("host"))
            .agg(F.sum("share").alias("mass")),
            total="coalesce(sum(mass), 0)",
        )
        deltas = [*deltas, delta]
        residual_bound = metrics["total"] * damping / (1 - damping)
        if len(deltas) > _ITERATIONS_PER_SUM:
            deltas = [
                checkpoint(
                    union_all(deltas)
                    .groupBy(*join_keys)
                    .agg(F.sum("mass").alias("mass"))
                )
            ]
    return (
        union_all(deltas)
        .groupBy("host")
        .agg(
            expr("sum(IF(trusted, mass, 0)) AS trust"),
            expr("sum(IF(trusted, 0, mass)) AS distrust"),
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.2,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``, ``html``) using ``rules`` (``host``, ``path``, ``verdict``).

    A rule matches its host and all subdomains by path prefix, and the longest match takes precedence.
    A host is a distrusted seed if a rule blocks its root path, and otherwise a trusted seed if any rule
    allows part of it. Returns ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the
    ``verdict``, and the host's ``trust`` and ``distrust``.

    A null URL or one without ``://`` has an empty host and path, and is allowed. Null HTML has no links,
    and pages of any length are scanned in full. Same-host links and duplicate links or rows do not affect
    scores. Rules without a host or a valid verdict are ignored. Empty input returns no rows.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    links = array_distinct(
        transform(
            regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1), _lower_ascii
        )
    )
    parsed = checkpoint(
        pages.select(
            "page_id",
            _lower_ascii(host).alias("host"),
            path.alias("path"),
            links.alias("links"),
        )
    )
    edges = checkpoint(
        parsed.selectExpr("host AS source", "explode(links) AS target")
        .where("source NOT IN ('', target)")
        .distinct()
    )
    hosts = parsed.select("host").union(edges.select("target")).distinct()
    host_rules = checkpoint(_rules_by_host(hosts, rules))

    is_blocked = _longest_matching_rule(lit("/"))["verdict"].eqNullSafe("block")
    has_allow_rule = exists("rules", lambda rule: rule["verdict"] == "allow")
    seeds = host_rules.where(is_blocked | has_allow_rule).select(
        "host", (~is_blocked).alias("trusted")
    )
    host_reputation = propagate_trust(edges, seeds, damping, tolerance).join(
        host_rules, "host", "full"
    )

    is_distrusted = (col("distrust") >= threshold) & (col("distrust") > col("trust"))
    return (
        lookup_join(parsed.drop("links"), host_reputation, ["host"])
        .withColumn("fitting", _longest_matching_rule(col("path")))
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            col("fitting.name").alias("rule"),
            coalesce(
                "fitting.verdict", when(is_distrusted, "block").otherwise("allow")
            ).alias("verdict"),
            "trust",
            "distrust",
        )
    )
