"""Tests for URL rules, and for host scores against a matrix power iteration. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from tallyflow.llm.jobs import URL_RULES
from tallyflow.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    build_host_graph,
    classify_urls,
    rank_hosts,
    select_seed_hosts,
)
from tests.comparing import collect_sorted_values
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LINK_SCHEMA = "source string, target string, pages long"
SEED_SCHEMA = "host string, verdict string"


def _pages(spark, urls_and_html):
    return table(
        spark,
        [(page_id, *page) for page_id, page in enumerate(urls_and_html)],
        PAGE_SCHEMA,
    )


def _make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?q=/de/#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "ftp://net/": ("net", "/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?to=http://b.net/": ("a.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://a.net\n/": ("a.net\n", "/", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "https://m.example.com/de/x": (
            "m.example.com",
            "/de/x",
            "example.com/de/",
            BLOCK,
        ),
        "https://É.org/fr/": ("É.org", "/fr/", "org/fr/", ALLOW),
        "https://casino-win.example.org/fr/": (
            "casino-win.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        "https://casino-win.example.org/es/": (
            "casino-win.example.org",
            "/es/",
            None,
            BLOCK,
        ),
        "https://roads.example.org/"
        + "x" * 100_000: ("roads.example.org", "/" + "x" * 100_000, None, ALLOW),
        "a.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        _pages(spark, [(url, None) for url in cases]), URL_RULES
    )
    assert collect_by_id(classified_df, "host", "path", "rule", "verdict") == dict(
        enumerate(cases.values())
    )


def test_host_graph_includes_only_cross_host_links(spark):
    html = (
        """<A class=x HREF='HTTP://B.test?q'> <a href=//c.test> <a href="/own"> <a href="http://a.test/">
        <a href="http://b.test/again"> <img src="http://d.test/"> <a data-href="http://e.test/">"""
        + "<a " * 50_000
    )
    pages_df = _pages(
        spark,
        [
            ("http://a.test/", html),
            ("http://a.test/2", _make_html_links("b.test")),
            (None, html),
        ],
    )
    links = collect_sorted_values(
        build_host_graph(pages_df), "source", "target", "pages"
    )
    assert links == [("a.test", "b.test", 2), ("a.test", "c.test", 1)]


def test_selects_seeds_only_when_rules_give_host_level_verdict(spark):
    urls = [
        "a.net/",
        "a.example.com/de/",
        "a.example.com/en/",
        "a.org/fr/",
        "a.org/en/",
        "spam.org/fr/",
    ]
    seeds_df = select_seed_hosts(
        _pages(spark, [(f"http://{url}", "") for url in urls]), URL_RULES
    )
    assert collect_by_id(seeds_df, "verdict") == {
        "a.net": BLOCK,
        "a.org": ALLOW,
        "spam.org": BLOCK,
    }


def test_distrust_propagates_backward_and_trust_outweighs_it(spark):
    links = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    pages_df = _pages(
        spark,
        [
            (f"http://{host}/", _make_html_links(*targets))
            for host, targets in links.items()
        ],
    )
    seeds_df = table(
        spark,
        [
            ("good", ALLOW),
            ("bad", BLOCK),
            ("bad", ALLOW),
            (None, BLOCK),
            ("victim", None),
        ],
        SEED_SCHEMA,
    )
    blocked_df = classify_urls(pages_df, [], seeds_df).filter("verdict = 'block'")
    assert collect_sorted_values(blocked_df, "host") == ["bad", "farm", "feeder"]


def test_host_scores_match_power_iteration(spark):
    rng, num_hosts, steps = random.Random(1), 25, 5
    weights = np.zeros((num_hosts, num_hosts))
    for _ in range(70):
        weights[rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)])] = (
            rng.randint(1, 5)
        )
    links = [(str(a), str(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    seeds_df = table(spark, [("1", ALLOW), ("2", ALLOW), ("0", BLOCK)], SEED_SCHEMA)
    ranked_df = rank_hosts(
        table(spark, links, LINK_SCHEMA), seeds_df, PropagationConfig(steps=steps)
    )

    for column, matrix, seed_hosts in [
        ("trust", weights, [1, 2]),
        ("distrust", weights.T, [0]),
    ]:
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores = restart = 0.15 * np.isin(np.arange(num_hosts), seed_hosts)
        for _ in range(steps):
            scores = restart + 0.85 * scores @ transition_matrix
        actual = collect_by_id(ranked_df, column)
        assert [actual.get(str(host), 0) for host in range(num_hosts)] == pytest.approx(
            scores, abs=1e-9
        )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        table(spark, [(None, "http://a.net/", "")] * 2, PAGE_SCHEMA),
        "row host verdict ruling source",
    )
    assert (
        collect_sorted_values(
            classify_urls(pages_df, URL_RULES), "host", "verdict", "ruling"
        )
        == [("a.net", BLOCK, "own")] * 2
    )
    assert classify_urls(_pages(spark, []), URL_RULES).collect() == []
