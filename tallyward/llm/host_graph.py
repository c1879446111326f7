"""Compute host trust and distrust scores from the link graph using only built-in Spark functions.

Good hosts rarely link to bad ones. Trust therefore propagates along links from trusted seeds, as
personalised PageRank (Gyongyi, Garcia-Molina and Pedersen 2004), and distrust propagates along
reversed links from blocked seeds (Krishnan and Raj 2006). A host is neither penalized for inbound
links from bad hosts nor rewarded for outbound links to good ones.

Edges are written once, bucketed by sending node, so each iteration only shuffles scores.
"""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.corpus import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    checkpoint_narrow,
)
from tallyward.operators.reshape import union_by_name
from tallyward.operators.skew import MAX_HOT_KEYS, MIN_ROWS_PER_SALT_BUCKET
from tallyward.runtime import coalesce_by_row_count, releasing_shuffles
from tallyward.session import new_work_folder

SCORE_COLUMNS = ("trust", "distrust")

# A task holds one bucket's sending nodes in memory, and their number is bounded by its edge count.
MAX_EDGES_PER_BUCKET = 500_000
_MIN_EDGES_PER_TASK = 20_000

_NODE_KEY = ["kind", "host"]
_SALTED_NODE_KEY = [*_NODE_KEY, "lane"]
_ACTIVE_NODE_FILTER = "fresh > 0 AND degree > 0"


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``trust`` and ``distrust`` scores for every host that is a seed or has a link.

    ``links`` has ``source`` and ``target`` host columns. ``seeds`` has a ``host`` column with its
    initial ``trust`` and ``distrust``. A host's score is its seed score plus incoming contributions,
    and a ``damping`` fraction of it is split evenly among its neighbours. This is PageRank with
    restarts at the seeds, left unnormalized so that thresholds are independent of graph size.
    Iteration stops once at most a ``tolerance`` fraction of the seed mass is still propagating.

    Links are deduplicated, and self-links and links with a null endpoint are dropped. Duplicate
    seeds use their maximum values, and null, negative or NaN values are treated as 0. Other columns
    are ignored, and empty input produces empty output.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance have to lie between 0 and 1")
    edges, degrees = _salt_edges(links)
    seed_scores = (
        seeds.filter("host IS NOT NULL")
        .selectExpr(
            "host", *[f"nanvl(double({name}), 0D) AS {name}" for name in SCORE_COLUMNS]
        )
        .unpivot("host", list(SCORE_COLUMNS), "kind", "fresh")
        .groupBy(*_NODE_KEY)
        .agg(F.expr("greatest(max(fresh), 0D) AS fresh"))
    )
    nodes, num_active = _apply_messages(
        degrees.withColumn("score", F.lit(0.0)), seed_scores
    )
    for _ in range(math.ceil(math.log(tolerance, damping))):
        if not num_active:
            break
        contribution = (damping * F.col("fresh") / F.col("degree")).alias("fresh")
        messages = (
            nodes.filter(_ACTIVE_NODE_FILTER)
            .select(
                *_NODE_KEY,
                contribution,
                F.expr("explode(sequence(0, lanes - 1)) AS lane"),
            )
            .hint("shuffle_hash")
            .join(edges, _SALTED_NODE_KEY)
            .selectExpr("kind", "neighbour AS host", "fresh")
        )
        nodes, num_active = _apply_messages(nodes.drop("fresh"), messages)
    score_exprs = [
        F.expr(f"sum(IF(kind = '{name}', score, 0D)) AS {name}")
        for name in SCORE_COLUMNS
    ]
    return nodes.groupBy("host").agg(*score_exprs)


def _salt_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one salted edge per link and score ``kind``, and each sending node's ``degree``.

    To avoid skew, a hub's edges are spread over ``lanes`` salt buckets, identified by ``lane``. The
    target bucket size is at least 1/``MAX_HOT_KEYS`` of all edges, which bounds the broadcast hub list.
    """
    distinct_links = (
        links.select("source", "target").filter("source != target").distinct()
    )
    distinct_links, count = checkpoint_with_count(distinct_links)
    edges = coalesce_by_row_count(distinct_links, count).selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, neighbour)"
    )
    num_salts = F.ceil(
        F.count("*") / max(MIN_ROWS_PER_SALT_BUCKET, 2 * count / MAX_HOT_KEYS)
    ).alias("lanes")
    degrees = checkpoint_narrow(
        edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"), num_salts)
    )
    hubs = F.broadcast(degrees.filter("lanes > 1"))
    salt_expr = "pmod(xxhash64(neighbour), coalesce(lanes, 1)) AS lane"
    salted_edges = edges.join(hubs, _NODE_KEY, "left").selectExpr(
        *edges.columns, salt_expr
    )
    return _write_bucketed_edges(salted_edges, 2 * count), degrees


def _write_bucketed_edges(edges: DataFrame, count: int) -> DataFrame:
    """Write ``count`` edges to shared storage, bucketed to join on the salted key without a shuffle."""
    spark = edges.sparkSession
    table_name = f"host_edges_{uuid.uuid4().hex}"
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_EDGES_PER_TASK
    )
    num_buckets = max(count // MAX_EDGES_PER_BUCKET + 1, parallelism)
    with releasing_shuffles(spark):
        writer = edges.repartition(num_buckets, *_SALTED_NODE_KEY).write.bucketBy(
            num_buckets, *_SALTED_NODE_KEY
        )
        writer.saveAsTable(table_name, "parquet", path=new_work_folder(spark))
    bucketed_edges = spark.table(table_name)
    # This drops only the catalog entry. The files remain and the DataFrame keeps its bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_edges


def _apply_messages(nodes: DataFrame, messages: DataFrame) -> tuple[DataFrame, int]:
    """Add incoming ``fresh`` scores and return the checkpointed nodes and the active node count."""
    grouped = union_by_name(nodes, messages).groupBy(*_NODE_KEY)
    updated_nodes, metrics = checkpoint_with_metrics(
        grouped.agg(
            F.expr("max(degree) AS degree"),
            F.expr("max(lanes) AS lanes"),
            F.expr("sum(coalesce(score, fresh)) AS score"),
            F.expr("sum(fresh) AS fresh"),
        ),
        rows=F.count("*"),
        moving=F.expr(f"count_if({_ACTIVE_NODE_FILTER})"),
    )
    return coalesce_by_row_count(updated_nodes, metrics["rows"]), metrics["moving"]
