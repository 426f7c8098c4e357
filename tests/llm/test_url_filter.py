"""Tests for URL filtering. All hosts and links are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests import by_hand
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    settings,
    force_large_group_path,
)
from tokentide.llm.queries import URL_RULES, url_verdicts
from tokentide.llm.url_filter import (
    Rule,
    extract_host_links,
    classify_urls,
    personalized_pagerank,
)
from tokentide.session import create_small_dataframe

RULES = [Rule.parse(line) for line in URL_RULES]


def pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def make_links_html(*hosts: str) -> str:
    return "".join(f'<p><a href="https://{host}/page">see</a></p>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(spark, assert_plain_sql):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://bare.org?next=http://a.com/de/", "bare.org", "", None, "allow"),
        ("ftp://É.com/fr/\nx#/de/", "É.com", "/fr/\nx", "com/fr/", "allow"),
        (
            "http://com/de/" + "x" * 100_000,
            "com",
            "/de/" + "x" * 100_000,
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = classify_urls(
        pages(spark, [(None, url, None) for url, *_ in cases]), RULES
    )
    assert_plain_sql(verdicts_df)
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule("allow", "a.com", "/"), Rule("block", "com", "/ad")]
    assert (
        classify_urls(pages(spark, [(1, "http://a.com/ads", "")]), rules).first().rule
        == "com/ad"
    )


def test_extracts_only_valid_cross_host_links(spark):
    html = """<A class=x HREF = 'HTTP://One.net/a'>1</A><a href=//two.net?x>2</a><a href="https://one.net">again</a>
        <a href="/own">3</a><a href="http://here.net/">4</a><abbr href="http://no.net"><a data-href="http://no.net">
        <!-- <a href="http://no.net"> --><script>'<a href="http://no.net">'</script><a href="mailto:a@no.net">"""
    rows = [(1, "http://here.net/", "<a " * 50_000 + ">" + html), (2, None, html)]
    assert to_sorted_rows(extract_host_links(pages(spark, rows))) == [
        ("here.net", "one.net"),
        ("here.net", "two.net"),
    ]


def test_scores_solve_pagerank_equations(spark):
    rng, n_hosts, damping = random.Random(1), 12, 0.3
    edges = {(0, target) for target in range(1, n_hosts)} | {
        (rng.randrange(9), rng.randrange(n_hosts)) for _ in range(15)
    }
    seed_weights = np.array([2.0, 0, 0, 1] + [0] * (n_hosts - 4))
    transition_matrix = np.zeros((n_hosts, n_hosts))
    transition_matrix[tuple(zip(*edges))] = 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(
        np.eye(n_hosts) - damping * transition_matrix.T, seed_weights
    )
    with force_large_group_path(spark):
        scores_df = personalized_pagerank(
            create_small_dataframe(spark, list(edges), "source int, target int"),
            create_small_dataframe(
                spark, list(enumerate(seed_weights)), "host int, weight double"
            ),
            damping,
            tolerance=1e-4,
        )
    assert [score for _, score in to_sorted_rows(scores_df)] == pytest.approx(
        expected, abs=1e-4
    )


def test_pagerank_iteration_does_not_shuffle_or_sort_edges(spark, stored_plans):
    edges_df = create_small_dataframe(
        spark, [(0, target) for target in range(1, 41)], "source bigint, target bigint"
    )
    with force_large_group_path(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        scores_df = personalized_pagerank(
            edges_df,
            create_small_dataframe(spark, [(0, 3.0)], "host bigint, weight double"),
            0.5,
            1e-3,
        )
    assert [score for _, score in to_sorted_rows(scores_df)] == pytest.approx(
        [3] + [1.5 / 40] * 40
    )
    plan_prefix, edge_scan, _ = stored_plans[-1].partition("InMemoryTableScan")
    edge_operators = plan_prefix.rpartition("FileScan")[2]
    assert (
        edge_scan and "Exchange" not in edge_operators and "Sort" not in edge_operators
    )


def test_distrust_propagates_backward_and_trust_forward_along_links(
    spark, assert_plain_sql
):
    rows = [
        (1, "http://bad.net/", make_links_html("victim.net")),
        (2, "http://fan.net/", make_links_html("bad.net")),
        (3, "http://fan-of-fan.net/", make_links_html("fan.net")),
        (4, "http://victim.net/", ""),
        (5, "http://good.net/", make_links_html("reporter.net")),
        (6, "http://reporter.net/", make_links_html("listed.net")),
    ]
    seed_hosts_df = create_small_dataframe(
        spark, [("Listed.net", None, 1.0)], "host string, trust double, distrust double"
    )
    verdicts_df = classify_urls(
        pages(spark, rows),
        [Rule("block", "bad.net", "/"), Rule("allow", "good.net", "/")],
        seed_hosts_df,
    )
    assert_plain_sql(verdicts_df)
    assert to_sorted_rows(
        verdicts_df.filter("verdict = 'block'").select("page_id")
    ) == [(1,), (2,), (3,)]
    assert verdicts_df.filter("page_id = 6").first().distrust == pytest.approx(0.85)


@pytest.mark.parametrize("threshold", [0.2, 0.0])
def test_unrelated_blocked_hosts_do_not_dilute_distrust(spark, threshold):
    rows = [
        (1, "http://fan.net/", make_links_html("bad.net")),
        (2, "http://fan-of-fan.net/", make_links_html("fan.net")),
    ]
    # Synthetic blocklist.
    blocked_hosts = ["bad.net", *[f"unrelated-{i}.net" for i in range(5000)]]
    seed_hosts_df = create_small_dataframe(
        spark,
        [(host, 0.0, 1.0) for host in blocked_hosts],
        "host string, trust double, distrust double",
    )
    verdicts = (
        classify_urls(pages(spark, rows), [], seed_hosts_df, threshold)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in verdicts] == ["block", "block"]
    assert [row.distrust for row in verdicts] == pytest.approx([0.85, 0.85**2])


def test_two_host_cycle_converges_in_two_iterations(spark, stored_plans):
    edges_df = create_small_dataframe(spark, [(0, 1), (1, 0)], "source int, target int")
    scores_df = personalized_pagerank(
        edges_df,
        create_small_dataframe(spark, [(0, 1.0)], "host int, weight double"),
        0.85,
        1e-9,
    )
    assert_same_rows(scores_df, [(0, 1 / (1 - 0.85**2)), (1, 0.85 / (1 - 0.85**2))])
    assert sum("InMemoryTableScan" in plan for plan in stored_plans) == 2


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(pages(spark, []), []).collect() == []


def test_url_verdicts_match_reference_on_sample_without_cross_host_links(
    spark, small_sample
):
    rule_results, expected = [], []
    for page in by_hand.table(small_sample, "pages"):
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            rule
            for rule in RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        rule_results.append(
            (
                page["page_id"],
                host,
                path,
                rule and rule.host + rule.path,
                rule and rule.verdict,
            )
        )
    for *row, verdict in rule_results:
        host_verdicts = [result[-1] for result in rule_results if result[1] == row[1]]
        trust, distrust = (
            host_verdicts.count(label) / len(host_verdicts)
            for label in ("allow", "block")
        )
        expected.append(
            (
                *row,
                verdict or ("block" if distrust - trust > 0.2 else "allow"),
                trust,
                distrust,
            )
        )
    assert_same_rows(url_verdicts(spark, small_sample), expected)
