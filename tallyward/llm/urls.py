"""Allow or block URLs based on explicit rules and host reputation in the link graph.

A few hand-written rules classify the URLs they match, and those hosts become seeds. The remaining
URLs are classified by the scores propagated to their host over the link graph (see
``host_graph``). Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.names import ColumnOrName
from tallyward.llm.corpus import (
    ascii_lower,
    pack_other_columns,
    checkpoint_narrow,
    text_or_empty,
    join_summary,
)
from tallyward.llm.host_graph import SCORE_COLUMNS, propagate_trust
from tallyward.runtime import MAX_BROADCAST_ROWS

URL_VERDICT_COLUMNS = ("host", "path", "rule", "verdict", *SCORE_COLUMNS)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute URL, scheme-relative URL or email address. Starting the match at
# a single rare character lets the regex engine skip quickly over the rest of the page.
_LINKED_HOST_PATTERN = (
    r"""[/@](?<=[:"'=]//|\w@)([\p{L}\p{N}_-]++(?:\.[\p{L}\p{N}_-]++)++(?::[0-9]++)?)"""
)


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract edges from each page's ``url`` host (``source``) to each ``target`` in its ``html``.

    URLs and email addresses are matched in both markup and text. Pages with null HTML or no host
    of their own produce no edges.
    """
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty("html"), F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        extract_host("url").alias("source"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", ascii_lower("target")).filter(
        "source NOT IN ('', target)"
    )


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = (),
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, the verdict is
    "block" when the host's distrust exceeds its trust by at least ``threshold``.

    Scores come from :func:`~.host_graph.propagate_trust` over ``links``. Each host is seeded with
    the fractions of its pages that the rules allow and block; a host seen only in links is seeded
    from its root path. A host with any of ``blocked_words`` in its name gets a distrust seed of 1.
    ``seeds`` can supply any number of additional ``host``, ``trust`` and ``distrust`` rows.

    Every row is classified, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path, matches no rule and is allowed. Existing columns with the output names are
    replaced, and the others pass through. Empty input produces empty output.
    """
    links = checkpoint_narrow(links.select("source", "target").distinct())
    parsed_pages = pages.select(
        pack_other_columns(pages, but=URL_VERDICT_COLUMNS),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    ).withColumn("ruling", _match_rule(rules, F.col("path")))
    seed_scores = _seeds(parsed_pages, links, rules, blocked_words)
    if seeds is not None:
        seed_scores = seed_scores.union(seeds.select("host", *SCORE_COLUMNS))
    scores = propagate_trust(links, seed_scores, damping, tolerance)
    graph_verdict = F.when(F.expr("distrust - trust") >= threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("ruling.verdict", graph_verdict).alias("verdict")
    return join_summary(parsed_pages, scores, "host", max_broadcast_rows).select(
        "others.*", "host", "path", "ruling.rule", verdict, *SCORE_COLUMNS
    )


def _match_rule(rules: Sequence[Rule], path: Column) -> Column:
    """Return the best-matching ``rule`` and ``verdict`` for ``host`` and ``path``, or null."""
    host, cases = F.col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if rule.verdict not in ("allow", "block") or not rule.host:
            raise ValueError(f"a rule has to allow or block a host, unlike {rule}")
        domain = ascii_lower(F.lit(rule.host))
        host_matches = (host == domain) | host.endswith(F.concat(F.lit("."), domain))
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_result = F.struct(name.alias("rule"), verdict.alias("verdict"))
        cases.append(F.when(host_matches & path.startswith(rule.path), rule_result))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _seeds(
    parsed_pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str],
) -> DataFrame:
    """Compute the initial trust and distrust of every host in the pages and links."""
    link_hosts = links.selectExpr(
        "explode(array(source, target))", "false", "string(NULL)"
    )
    all_hosts = parsed_pages.selectExpr(
        "host", "true AS is_page", "ruling.verdict"
    ).union(link_hosts)

    def verdict_ratio(verdict: str) -> Column:
        page_ratio = F.try_divide(
            F.count_if(F.col("verdict") == verdict), F.count_if("is_page")
        )
        return F.coalesce(
            page_ratio,
            F.when(_match_rule(rules, F.lit("/"))["verdict"] == verdict, 1.0),
        )

    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    blocklist_score = F.when(
        F.arrays_overlap(F.split("host", r"\P{L}+"), blocklist), 1.0
    )
    return all_hosts.groupBy("host").agg(
        verdict_ratio("allow").alias("trust"),
        F.coalesce(blocklist_score, verdict_ratio("block")).alias("distrust"),
    )
