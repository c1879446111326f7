"""Deterministic k-means: the result depends only on the data, not on its partitioning.

Both k-means++ initialisation (Arthur and Vassilvitskii 2007) and Lloyd's iterations run in Spark
over all points; only centres and their sums are collected to the driver. A poor initialisation
converges to a poor local optimum, so several are evaluated in each pass and the one with the lowest
cost is kept.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.hashing import hash_to_uniform
from tallyward.functions.names import as_column, quoted
from tallyward.runtime import checkpoint

NUM_INITIALIZATIONS = 12

# Takes an initialisation index, a batch of points and their squared distances to its centres.
_SummaryFunction = Callable[[int, pa.RecordBatch, np.ndarray], dict]


def assign_clusters(
    df: DataFrame, features: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Add the ``cluster_no`` of each row's nearest centre and the ``center_distance`` to it."""
    sq_distance_exprs = [
        " + ".join(
            f"({quoted(name)} - {coord!r}D) * ({quoted(name)} - {coord!r}D)"
            for name, coord in zip(features, center, strict=True)
        )
        for center in centers.tolist()
    ]
    distances_df = df.withColumn(
        "_squares",
        F.expr(f"CAST(array({', '.join(sq_distance_exprs)}) AS array<double>)"),
    )
    return distances_df.selectExpr(
        "* EXCEPT (_squares)",
        "int(array_position(_squares, array_min(_squares)) - 1) AS cluster_no",
        "sqrt(array_min(_squares)) AS center_distance",
    )


def fit_centers(
    df: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.002
) -> np.ndarray:
    """Fit centres of ``k`` non-empty clusters, each within ``tolerance`` of its cluster's mean.

    Returns fewer than ``k`` centres only if there are fewer than ``k`` distinct points.
    """
    point = F.array(*[as_column(name).cast("double") for name in features]).alias(
        "point"
    )
    points = checkpoint(df.groupBy(point).agg(F.count("*").alias("weight")))
    starts = _seeds(points, k, len(features))
    if starts.shape[1] < k:
        return starts[0]
    while True:
        sizes, costs, sums = _cluster_sums(points, starts)
        # Round to remove floating-point differences caused by partition summation order.
        updated = (sums / np.maximum(sizes, 1)[:, :, None]).round(12)
        best = costs.sum(axis=1).astype(np.float32).argmin()
        if (
            sizes[best].all()
            and np.linalg.norm(updated - starts, axis=2)[best].max() <= tolerance
        ):
            return starts[best]
        if len(to_reseed := np.flatnonzero(~sizes.all(axis=1))):
            updated[to_reseed, sizes[to_reseed].argmin(axis=1)] = _draw(points, starts)[
                to_reseed
            ]
        starts = updated


def _seeds(points: DataFrame, k: int, dimension: int) -> np.ndarray:
    """Return the initial k-means++ centres, indexed by initialisation and cluster."""
    starts = np.zeros((NUM_INITIALIZATIONS, 0, dimension))
    while starts.shape[1] < k and len(sampled := _draw(points, starts)):
        starts = np.concatenate([starts, sampled[:, None]], axis=1)
    return starts


def _draw(points: DataFrame, starts: np.ndarray) -> np.ndarray:
    """Sample one point per initialisation by k-means++ weighting.

    A point's sampling weight is its weight times its squared distance to the nearest centre. The
    selected point maximises that weight divided by an exponential variate derived from its hash.
    Returns an empty array once every point is a centre.
    """

    def select_candidate(
        init_index: int, batch: pa.RecordBatch, sq_distances: np.ndarray
    ) -> dict:
        weights = batch["weight"].to_numpy() * (
            sq_distances.min(axis=1) if sq_distances.size else 1
        )
        scores = weights / -np.log(_to_matrix(batch["draws"])[:, init_index])
        return {"luck": [scores.max()], "point": batch["point"].take([scores.argmax()])}

    draws = [
        hash_to_uniform("point", F.lit(init_index), F.lit(starts.shape[1]))
        for init_index in range(NUM_INITIALIZATIONS)
    ]
    draws_df = points.withColumn("draws", F.array(*draws))
    candidates = _summarize_per_initialization(
        draws_df, starts, select_candidate, "luck double, point array<double>"
    )
    sampled = (
        candidates.filter("luck > 0").groupBy("start").agg(F.max_by("point", "luck"))
    )
    return np.array([point for _, point in sorted(sampled.collect())])


def _cluster_sums(points: DataFrame, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum the weights, squared distances and coordinates per initialisation and cluster."""
    _, k, dimension = starts.shape

    def sum_batch(_: int, batch: pa.RecordBatch, sq_distances: np.ndarray) -> dict:
        membership = sq_distances.argmin(axis=1) == np.arange(k)[:, None]
        terms = np.column_stack(
            [np.ones(len(batch)), sq_distances.min(axis=1), _to_matrix(batch["point"])]
        )
        totals = (membership * batch["weight"].to_numpy() @ terms).ravel()
        return {"place": np.arange(len(totals)), "total": totals}

    partial_sums = _summarize_per_initialization(
        points, starts, sum_batch, "place long, total double"
    )
    totals = [
        total
        for *_, total in sorted(
            partial_sums.groupBy("start", "place").sum("total").collect()
        )
    ]
    stats = np.reshape(totals, (len(starts), k, 2 + dimension))
    return stats[:, :, 0], stats[:, :, 1], stats[:, :, 2:]


def _summarize_per_initialization(
    points: DataFrame, starts: np.ndarray, summary_fn: _SummaryFunction, schema: str
) -> DataFrame:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for init_index, centers in enumerate(starts):
                diffs = _to_matrix(batch["point"])[:, None] - centers
                summary = pa.record_batch(
                    summary_fn(
                        init_index, batch, np.einsum("pcf,pcf->pc", diffs, diffs)
                    )
                )
                yield summary.append_column(
                    "start", pa.repeat(init_index, len(summary))
                )

    return points.mapInArrow(summarize, f"{schema}, start long")


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
