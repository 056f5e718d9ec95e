"""Tests for URL rules, and for trust and distrust propagation against a closed-form matrix solution."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tripline.llm.literals import create_literal_df
from tripline.llm.queries import URL_RULES
from tripline.llm.url_filter import classify_urls, propagate_trust

RULE_SCHEMA = "host string, path string, verdict string"


def judge(spark, pages, rules=URL_RULES):
    pages = with_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, url string, html string")
    )
    return classify_urls(pages, create_literal_df(spark, rules, RULE_SCHEMA))


def make_html_links(*hosts):
    return "".join(
        f'<p><A class="x" HREF="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    # These URLs are synthetic.
    cases = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://a.example.net?x=/en/": ("a.example.net", "", None, "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://b.example.com/de/1": (
            "b.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://b.example.com/de": ("b.example.com", "/de", None, "allow"),
        "http://Ü.org/fr/x://c.net/": ("Ü.org", "/fr/x://c.net/", "org/fr/", "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "a.net/no/scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = judge(spark, [(n, url, None) for n, url in enumerate(cases)]).drop(
        "trust", "distrust"
    )
    assert_rows(
        classified_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_host_linking_to_blocked_hosts_is_blocked_unless_trusted(spark):
    pages = [
        (1, "http://farm.com/", make_html_links("spam.net")),
        (2, "http://feeder.com/", make_html_links("farm.com", "feeder.com")),
        (3, "http://news.com/", make_html_links("spam.net")),
        (4, "http://library.org/", make_html_links("news.com")),
        (5, "http://victim.com/", '<a href="/relative">x</a>'),
        (6, "http://spam.net/", make_html_links("victim.com")),
    ]
    classified_df = judge(spark, pages)
    assert_rows(
        classified_df.where("verdict = 'block'").select("page_id"), [(1,), (2,), (6,)]
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_scores_match_linear_system_solution_on_cyclic_graph(spark):
    adjacency = np.random.default_rng(0).random((12, 12)) < 0.25
    np.fill_diagonal(adjacency, False)
    edges = create_literal_df(
        spark,
        [(str(a), str(b)) for a, b in zip(*np.nonzero(adjacency))],
        "source string, target string",
    )
    seeds = create_literal_df(
        spark, [("0", True), ("1", True), ("2", False)], "host string, trusted boolean"
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(edges, seeds, damping=0.45, tolerance=1e-4).collect()
    }
    for name, graph, seed_ids in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition_matrix = 0.45 * graph / graph.sum(axis=1, keepdims=True).clip(min=1)
        expected = np.linalg.inv(np.eye(12) - transition_matrix)[seed_ids].sum(axis=0)
        assert (
            sum(
                abs((scores[host][name] if host in scores else 0) - expected[host])
                for host in range(12)
            )
            < 1e-4
        )
    with pytest.raises(ValueError, match="never settles"):
        propagate_trust(edges, seeds, damping=1)


def test_small_distrust_contributions_accumulate_after_high_fan_out(spark):
    # These URLs are synthetic.
    intermediate_hosts = [f"fan{n}.com" for n in range(9000)]
    pages = [
        (n, f"http://{host}/", make_html_links("spam.net"))
        for n, host in enumerate(intermediate_hosts)
    ]
    classified_df = judge(
        spark, [*pages, (-1, "http://hub.com/", make_html_links(*intermediate_hosts))]
    )
    assert_rows(
        classified_df.where("verdict = 'block'").select("host", "distrust"),
        [("hub.com", 0.85**2)],
    )


def test_handles_malformed_pages_and_rules(spark):
    page = (None, "http://a.net/" + "x" * 100_000, "<a " * 20_000)
    rules = [
        (None, "/", "block"),
        ("net", None, "allow"),
        ("NET", "", "block"),
        ("a.net", "/", "maybe"),
    ]
    assert_rows(
        judge(spark, [page, page], rules).select("page_id", "rule", "verdict"),
        [(None, "net", "block")] * 2,
    )


def test_handles_empty_pages_or_rules(spark):
    assert judge(spark, []).collect() == []
    assert_rows(
        judge(spark, [(1, "http://a.net/", "")], []).select("rule", "verdict"),
        [(None, "allow")],
    )
