"""Tests for URL filtering rules and trust propagation. All hosts are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from listwright.llm.queries import URL_RULES, url_verdicts
from listwright.llm.url_filter import PropagationConfig, classify_urls, propagate_trust
from tests.llm.support import to_multiset, make_df, read_sample_rows

TEXT = pa.string()


def run_url_filter(spark, pages, rules=URL_RULES):
    pages = make_df(
        spark, pages, page_id=pa.int64(), url=TEXT, html=TEXT, host=TEXT, rule=TEXT
    )
    return classify_urls(
        pages, make_df(spark, rules, host=TEXT, path=TEXT, verdict=TEXT)
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "x://WWW.Example.com/en/?a#b": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://bare.com?u=http://x.net/es/": ("bare.com", "", None, "allow"),
        "http://É.net/es/\n1": ("É.net", "/es/\n1", "net/es/", "block"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        f"http://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("tie.org", "/", "allow"),
        ("TIE.org", "/", "block"),
        (None, "/", "block"),
    ]
    pages = [*enumerate(cases), *[(None, "http://tie.org/")] * 2]
    result = run_url_filter(spark, pages, rules).drop("trust", "distrust")
    assert to_multiset(result) == to_multiset(
        (page_id, *cases[url]) for page_id, url in pages
    )


def test_blocks_pages_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    pages = [
        (1, "http://bad.net/es/", '<a href="http://victim.org/">'),
        (2, "http://farm.org/", "<A class=x HREF='//BAD.net/x'>"),
        (3, "http://feeder.org/", "<a href=https://farm.org>"),
        (4, "http://good.com/", '<a href="https://news.org/a"><a href="/self">'),
        (
            5,
            "http://news.org/",
            '<a href="http://bad.net/es/"><a href="http://news.org/">',
        ),
        (6, "http://victim.org/", "just the words http://bad.net/"),
    ]
    result = {row.page_id: row for row in run_url_filter(spark, pages).collect()}
    assert {page_id for page_id, row in result.items() if row.verdict == "block"} == {
        1,
        2,
        3,
    }
    assert (result[5].trust, result[5].distrust) == pytest.approx(
        (0.15 * 0.85, 0.15 * 0.85 / 2)
    )


def test_scores_match_exact_pagerank_solution(spark, as_if_large):
    rng, n = random.Random(1), 30
    edges = [(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(90)]
    seeds = {"allow": [1, 2], "block": [0]}
    scores = propagate_trust(
        make_df(spark, [(str(a), str(b)) for a, b in edges], source=TEXT, target=TEXT),
        make_df(
            spark,
            [(str(h), v) for v in seeds for h in seeds[v]],
            host=TEXT,
            verdict=TEXT,
        ),
        PropagationConfig(damping=0.3, tolerance=2e-3),
    )
    score_vectors = np.zeros((2, n))
    for host, *host_scores in scores.collect():
        score_vectors[:, int(host)] = host_scores

    adjacency = np.zeros((n, n))
    for a, b in edges:
        adjacency[a, b] = a != b
    for host_scores, matrix, seed_hosts in zip(
        score_vectors, (adjacency, adjacency.T), seeds.values()
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n) - 0.3 * transition.T, 0.7 * np.isin(range(n), seed_hosts)
        )
        assert host_scores == pytest.approx(expected, abs=2e-3)


def test_empty_inputs(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, [(1, "http://x.net/es/")], rules=[]).first().verdict
        == "allow"
    )


def test_sample_pages_use_longest_matching_rule(spark, medium_folder):
    result = {row.page_id: row for row in url_verdicts(spark, medium_folder).collect()}
    for page_id, url, _ in read_sample_rows(medium_folder, "pages"):
        row, host, path = (
            result.pop(page_id),
            urlsplit(url).netloc.lower(),
            urlsplit(url).path,
        )
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, default=(0, None, row.verdict))[1:],
        )
    assert not result
