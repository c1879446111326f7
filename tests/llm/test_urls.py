"""Test URL rules and link-graph scores against string-matching and matrix-based references.

All hosts are fictional.
"""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyward.llm import host_graph
from tallyward.llm.queries import BLOCKED_HOST_WORDS, URL_RULES, url_verdicts
from tallyward.llm.urls import (
    URL_VERDICT_COLUMNS,
    Rule,
    extract_host_links,
    classify_urls,
)
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows_equal, data_dir, get_physical_plan, table


def make_links(spark, *pairs):
    return table(spark, "source string, target string", *pairs)


def make_seeds(spark, *rows):
    return table(spark, "host string, trust double, distrust double", *rows)


def make_urls(spark, urls):
    return table(spark, "page_id int, url string", *enumerate(urls))


def reference_url_verdict(url, rules):
    """Return (host, path, rule, verdict). Rule and verdict are None if no rule matches."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def test_scores_match_personalised_pagerank_on_forward_and_reversed_graphs(spark):
    rng = random.Random(3)
    num_hosts = 300
    damping = 0.3
    pairs = [(rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(500)]
    pairs += [(0, target) for target in range(num_hosts)] + [
        (source, 1) for source in range(num_hosts - 9)
    ]
    seed_scores = np.array(
        [[rng.choice([0, 0, 0, 0.5, 1]) for _ in "td"] for _ in range(num_hosts)]
    )
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*pairs))] = 1
    np.fill_diagonal(adjacency, 0)
    scores_df = host_graph.propagate_trust(
        make_links(spark, *[(str(source), str(target)) for source, target in pairs]),
        make_seeds(
            spark, *[(str(host), *row) for host, row in enumerate(seed_scores.tolist())]
        ),
        damping,
        tolerance=1e-4,
    )
    actual = np.array(
        [row[1:] for row in sorted(scores_df.collect(), key=lambda row: int(row.host))]
    )
    for score_index, edges in enumerate((adjacency, adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            seed_scores[:, score_index],
        )
        assert (
            np.abs(actual[:, score_index] - expected).sum()
            <= 1e-4 * seed_scores[:, score_index].sum()
        )


def test_hub_edges_are_salted(spark):
    links_df = spark.range(9000).selectExpr(
        "string(id) AS source", "IF(id % 3 = 0, 'hub', string(id + 1)) AS target"
    )
    edges_df, _ = host_graph._salt_edges(links_df)
    stats_df = (
        edges_df.groupBy("kind", "host", "lane")
        .count()
        .agg(F.max("count"), F.sum("count"))
    )
    max_edges_per_key, total_edges = stats_df.first()
    assert max_edges_per_key < 200 and total_edges == 18_000


def test_iterations_do_not_shuffle_edges(spark, executed_plans, monkeypatch):
    monkeypatch.setattr(host_graph, "MAX_EDGES_PER_BUCKET", 50)
    ring_df = spark.range(100).selectExpr(
        "string(id) AS source", "string((id + 1) % 100) AS target"
    )
    scores_df = host_graph.propagate_trust(
        ring_df, make_seeds(spark, ("0", 1.0, 1.0)), 0.5, tolerance=0.3
    )
    propagated_scores = [
        ("1", 0.5, 0.0),
        ("2", 0.25, 0.0),
        ("99", 0.0, 0.5),
        ("98", 0.0, 0.25),
    ]
    assert_rows_equal(
        scores_df.where("trust + distrust > 0"), [("0", 1.0, 1.0), *propagated_scores]
    )
    iteration_plans = [
        plan for plan in executed_plans if "SelectedBucketsCount: 5 out of 5" in plan
    ]
    exchanges = [
        node
        for plan in iteration_plans
        for node in plan.split("\n\n")
        if "Exchange\n" in node
    ]
    assert (
        len(iteration_plans) == 2
        and exchanges
        and not any("neighbour#" in node for node in exchanges)
    )
    assert not spark.catalog.listTables(pattern="host_edges_*")


def test_edge_case_links_and_seeds(spark):
    links_df = make_links(
        spark, ("a", "b"), ("a", "b"), ("a", "a"), ("a", None), (None, "b")
    )
    seeds_df = make_seeds(
        spark,
        ("a", 1.0, None),
        ("a", 0.2, -3.0),
        ("c", float("nan"), 1.0),
        (None, 1.0, 1.0),
    )
    scores_df = host_graph.propagate_trust(
        with_clashing_columns(links_df), with_clashing_columns(seeds_df), 0.5
    )
    assert_rows_equal(scores_df, [("a", 1.0, 0.0), ("b", 0.5, 0.0), ("c", 0.0, 1.0)])
    with pytest.raises(ValueError, match="damping"):
        host_graph.propagate_trust(links_df, seeds_df, damping=1)


def test_hosts_without_a_rule_are_classified_by_link_scores_and_blocked_words(spark):
    names = "good farm feeder victim vouched listed my-casino casinos".split()
    links = [
        ("farm", "spam"),
        ("feeder", "farm"),
        ("spam", "victim"),
        ("good", "vouched"),
        ("vouched", "listed"),
    ]
    classified_df = classify_urls(
        make_urls(spark, [f"https://{name}.test/page" for name in names]),
        make_links(
            spark, *[(f"{source}.test", f"{target}.test") for source, target in links]
        ),
        [Rule("allow", "good.test"), Rule("block", "SPAM.test")],
        make_seeds(spark, ("listed.test", 0.0, 1.5)),
        blocked_words=["casino"],
    )
    blocked = {
        names[row.page_id] for row in classified_df.where("verdict = 'block'").collect()
    }
    assert blocked == {"farm", "feeder", "listed", "my-casino"}


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000], ids=["joined", "broadcast"])
def test_edge_case_urls_use_longest_matching_rule(spark, max_broadcast_rows):
    rng = random.Random(4)
    prefixes = ["https://", "x://", "://", "", "a?b=http://", "\n://"]
    hosts = [
        "NET",
        "a.Example.net",
        "myexample.net",
        "É.ORG",
        "a.net:80",
        "u@example.com",
        "",
        "İ",
    ]
    suffixes = [
        "",
        "/",
        "/en/",
        "/en",
        "/EN/x",
        "/de/1?q",
        "?/fr/",
        "#/",
        "/fr/\n://b.net/",
    ]
    urls = ["".join(map(rng.choice, (prefixes, hosts, suffixes))) for _ in range(900)]
    urls += [None, "", "https://a.net/" + "x" * 300_000, *["https://hot.org/fr/"] * 500]
    rules = [*URL_RULES, Rule("allow", "example.com", "/de/")]
    classified_df = classify_urls(
        make_urls(spark, urls),
        make_links(spark),
        rules,
        max_broadcast_rows=max_broadcast_rows,
    )
    assert_rows_equal(
        classified_df.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        ),
        [
            (page_id, *reference_url_verdict(url, rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_extracts_links_to_external_hosts(spark):
    html = """<a href="HTTPS://B.test/x">b</a> <img src=//c.test:8080/i> <a href='/local/a.test'>
        <a href="https://a.test/">self</a> See http://d.test, or ask me@e.test. 1//2.5 @f.test"""
    pages_df = table(
        spark,
        "url string, html string",
        ("https://a.test/", html),
        (None, html),
        ("https://g.test/", None),
        ("https://h.test/", "a@" + "b" * 400_000 + " ://" + "c." * 200_000 + "d"),
    )
    links_df = extract_host_links(with_clashing_columns(pages_df)).selectExpr(
        "source", "right(target, 11)"
    )
    targets = ["b.test", "c.test:8080", "d.test", "e.test"]
    assert_rows_equal(
        links_df,
        [*[("a.test", target) for target in targets], ("h.test", "c.c.c.c.c.d")],
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    input_df = table(
        spark,
        "id int, url string, Host int, ruling string",
        *[(None, None, 5, "x")] * 2,
    )
    pages_df = with_clashing_columns(input_df)
    classified_df = classify_urls(pages_df, make_links(spark), URL_RULES)
    assert classified_df.columns == [
        *pages_df.drop("Host").columns,
        *URL_VERDICT_COLUMNS,
    ]
    assert_rows_equal(
        classified_df.select("ruling", *URL_VERDICT_COLUMNS),
        [("x", "", "", None, "allow", 0.0, 0.0)] * 2,
    )
    assert classify_urls(pages_df.limit(0), make_links(spark)).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, make_links(spark), [Rule("deny", "net")])


def test_sample_pages_are_classified_without_python_udfs(spark, executed_plans):
    classified_df = url_verdicts(spark, data_dir("sf0.1"))
    expected = []
    for page in pq.read_table(f"{data_dir('sf0.1')}/pages.parquet").to_pylist():
        host, path, rule, verdict = reference_url_verdict(page["url"], URL_RULES)
        hostname_verdict = (
            "block"
            if set(re.split("[.-]", host)) & set(BLOCKED_HOST_WORDS)
            else "allow"
        )
        expected.append(
            (page["page_id"], host, path, rule, verdict or hostname_verdict)
        )
    assert_rows_equal(classified_df.drop(*host_graph.SCORE_COLUMNS), expected)
    assert not re.search(
        "Python|Arrow|Pandas",
        "".join(executed_plans) + get_physical_plan(classified_df),
    )
