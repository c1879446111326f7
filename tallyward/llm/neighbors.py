"""Maximum inner product search using one vantage-point tree per shard.

A small routing tree, fitted on a sample, partitions the space into regions. Each region is sharded
by row count, so a heavily duplicated vector spans several shards. A query first searches one shard
in its own region. Those results are used to prune whole regions, and branches in all other shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.names import as_column
from tallyward.llm.arrays import flatten_lists
from tallyward.llm.batches import Batches, broadcast_value
from tallyward.llm.corpus import deduplicate_by_id, checkpoint_step, checkpoint_narrow
from tallyward.llm.vantage_tree import Shard, VantageTree, normalize_vectors

_SAMPLES_PER_REGION = 8
_SHARD_KEY = ["region", "part"]
_SHARD_ARRAYS = {
    "ids": "long",
    "vectors": "double",
    "leaf_of": "long",
    "vantages": "double",
    "radii": "double",
}


@dataclass(frozen=True)
class VectorIndex:
    """Checkpointed ``shards`` and their ``router`` tree, with a ``regions`` row per non-empty leaf."""

    dimension: int
    router: Broadcast
    regions: DataFrame
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
    leaf_size: int = 64,
    sample_values: int = 1 << 21,
) -> VectorIndex:
    """Index all valid vectors in shards of up to roughly ``shard_rows`` rows.

    Only the router is fitted on a sample, which is selected by id hash and limited to
    ``sample_values`` components in total. The sample size also bounds the number of regions.

    Vectors that are null, zero, or contain a null or non-finite component are dropped. Vectors and
    queries are zero-padded to the largest indexed dimension. Rows with a null id are dropped,
    duplicate ids keep the maximum vector, and other columns are ignored. Searching an index built
    from empty input returns no results.
    """
    valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
    max_dimension = F.coalesce(F.max(F.array_size("vector")), F.lit(1))
    dimension, count = valid_vectors.agg(max_dimension, F.count("*")).first()

    sample_size = max(sample_values // dimension, 1)
    sample_ids = F.broadcast(
        valid_vectors.select("id").orderBy(F.xxhash64("id")).limit(sample_size)
    )
    sample = (
        valid_vectors.join(sample_ids, "id")
        .toArrow()
        .sort_by("id")["vector"]
        .combine_chunks()
    )
    regions = max(min(2 * count // shard_rows, len(sample) // _SAMPLES_PER_REGION), 1)
    tree, _ = VantageTree.fit(
        normalize_vectors(_to_matrix(sample, dimension))[0], regions.bit_length() - 1
    )
    router = broadcast_value(vectors.sparkSession, tree)

    routed_vectors = valid_vectors.withColumn(
        "region", _assign_region(router, dimension)
    )
    regions = checkpoint_narrow(
        routed_vectors.groupBy("region").agg(
            F.ceil(F.count("*") / shard_rows).alias("parts"),
            F.sqrt(F.max(_squared_norm(F.col("vector")))).alias("longest"),
        )
    )
    array_fields = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in _SHARD_ARRAYS.items()
    )
    shards = (
        _assign_shards(routed_vectors, regions)
        .groupBy(*_SHARD_KEY)
        .applyInArrow(
            lambda shard: _build_shard(shard, dimension, leaf_size),
            f"region long, part long, {array_fields}",
        )
    )
    return VectorIndex(dimension, router, regions, checkpoint_step(shards))


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_queries: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    A ``relaxation`` of 1 gives exact results. Larger values scale up each branch's distance lower
    bound before pruning, which is faster but may miss neighbours. Scores are always exact, in
    double precision, and ties are broken by the smaller id. Each task searches one shard for up to
    roughly ``block_queries`` queries. Queries are truncated to the index dimension, then invalid
    and duplicate rows are handled as in :func:`build_index`.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation are at least one")
    truncated = F.slice(as_column(vector_col), 1, index.dimension).alias("vector")
    valid_queries = _select_valid_vectors(
        queries.select(as_column(id_col).alias("id"), truncated), "id", "vector"
    )
    search = partial(_search_shards, index, k + exclude_self, relaxation, block_queries)
    routed_queries = valid_queries.withColumn(
        "region", _assign_region(index.router, index.dimension)
    )
    initial_visits = checkpoint_narrow(_assign_shards(routed_queries, index.regions))
    initial_matches = checkpoint_narrow(
        search(initial_visits.withColumn("floor", F.lit(float("-inf"))))
    )

    min_scores = initial_matches.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k + exclude_self, F.min("score")).alias("floor")
    )
    bounded_queries = initial_visits.join(min_scores, "id", "left").fillna(
        float("-inf"), "floor"
    )
    bounded_queries = checkpoint_narrow(
        bounded_queries.withColumnsRenamed(
            {name: f"home_{name}" for name in _SHARD_KEY}
        )
    )
    visits = (
        _route_to_candidate_regions(bounded_queries, index, relaxation)
        .join(F.broadcast(index.regions), "region")
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .filter("region != home_region OR part != home_part")
    )
    matches = initial_matches.union(search(visits))
    if exclude_self:
        matches = matches.filter("query_id != vec_id")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def tune_relaxation(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.97,
    factors: Sequence[float] = (4.0, 2.5, 1.5),
    sample_queries: int = 256,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[float, float]:
    """Return the largest of ``factors`` that meets ``min_recall`` (1 if none does) and its recall.

    Recall loss depends on the data and is highest at low intrinsic dimensionality. Recall is
    measured against exact search on up to ``sample_queries`` queries sampled by id hash.
    """
    sample = (
        _select_valid_vectors(queries, id_col, vector_col)
        .orderBy(F.xxhash64("id"))
        .limit(sample_queries)
    )
    search = partial(
        nearest_neighbors,
        index,
        checkpoint_step(sample),
        k,
        id_col="id",
        vector_col="vector",
    )
    exact = checkpoint_narrow(search(1.0))
    for factor in sorted(factors, reverse=True):
        if (recall := compute_recall(search(factor), exact)) >= min_recall:
            return factor, recall
    return 1.0, 1.0


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value * value)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = as_column(vector_col).cast("array<double>").alias("vector")
    deduplicated = deduplicate_by_id(
        df.select(as_column(id_col).cast("long").alias("id"), vector)
    )
    # This also drops zero and NaN norms: log(0) is null, and Spark orders NaN above infinity.
    return deduplicated.filter(F.log(_squared_norm(F.col("vector"))) < float("inf"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return matrix


def _assign_region(router: Broadcast, dimension: int) -> Column:
    @F.arrow_udf("long")
    def find_region(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router.value.leaf_of(normalize_vectors(_to_matrix(vectors, dimension))[0])
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a join's null check.
    return find_region.asNondeterministic()("vector")


def _route_to_candidate_regions(
    queries: DataFrame, index: VectorIndex, relaxation: float
) -> DataFrame:
    """Replicate each query to every ``region`` that could yield a score of at least its ``floor``."""
    router, dimension = index.router, index.dimension
    max_norms = np.zeros(router.value.leaves)
    for row in index.regions.collect():
        max_norms[row.region] = row.longest

    def route(batches: Batches) -> Batches:
        for batch in batches:
            directions, norms = normalize_vectors(
                _to_matrix(batch["vector"], dimension)
            )
            min_scores = batch["floor"].to_numpy() / norms
            for region, query_indices in router.value.visits(
                directions, min_scores, max_norms, relaxation
            ):
                yield batch.take(query_indices).append_column(
                    "region", pa.repeat(region, len(query_indices))
                )

    return queries.mapInArrow(route, f"{queries.schema.toDDL()}, region long")


def _assign_shards(routed_vectors: DataFrame, regions: DataFrame) -> DataFrame:
    joined = routed_vectors.join(F.broadcast(regions), "region")
    return joined.select(
        "id", "vector", "region", F.pmod(F.xxhash64("id"), "parts").alias("part")
    )


def _build_shard(rows: pa.Table, dimension: int, leaf_size: int) -> pa.Table:
    vectors = _to_matrix(rows["vector"].combine_chunks(), dimension)
    shard = Shard.build(rows["id"].to_numpy(), vectors, leaf_size)
    arrays = vars(shard) | vars(shard.tree)
    flattened = {name: [arrays[name].ravel()] for name in _SHARD_ARRAYS}
    return pa.table({name: rows[name][:1] for name in _SHARD_KEY} | flattened)


def _search_shards(
    index: VectorIndex, k: int, relaxation: float, block_queries: int, visits: DataFrame
) -> DataFrame:
    """Search each shard for the queries routed to it. Hot shards are replicated, salted by ``lane``."""
    dimension = index.dimension

    def search_block(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard_table):
            empty_ids = np.zeros(0, np.int64)
            return pa.table(
                {"query_id": empty_ids, "vec_id": empty_ids, "score": np.zeros(0)}
            )
        ids, vectors, leaf_of, vantages, radii = (
            shard_table[name][0].values.to_numpy() for name in _SHARD_ARRAYS
        )
        tree = VantageTree(vantages.reshape(-1, dimension), radii)
        query_indices, neighbor_ids, scores = Shard(
            ids, vectors.reshape(-1, dimension), leaf_of, tree
        ).search(
            _to_matrix(query_block["vector"].combine_chunks(), dimension),
            query_block["floor"].to_numpy(),
            k,
            relaxation,
        )
        return pa.table(
            {
                "query_id": query_block["id"].take(query_indices),
                "vec_id": neighbor_ids,
                "score": scores,
            }
        )

    queries_per_shard = F.count("*") / (F.max("part") + 1)
    replica_counts = visits.groupBy("region").agg(
        F.ceil(queries_per_shard / block_queries).alias("lanes")
    )
    replica_counts = F.broadcast(checkpoint_narrow(replica_counts))
    query_blocks = visits.join(replica_counts, "region").select(
        "id",
        "vector",
        "floor",
        *_SHARD_KEY,
        F.pmod(F.hash("id"), "lanes").alias("lane"),
    )
    replicas = index.shards.join(
        replica_counts.toDF("region", "copies"), "region"
    ).withColumn("lane", F.expr("explode(sequence(0, copies - 1))"))
    cogrouped = query_blocks.groupBy(*_SHARD_KEY, "lane").cogroup(
        replicas.groupBy(*_SHARD_KEY, "lane")
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
