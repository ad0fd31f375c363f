"""K-means customer segmentation on recency, frequency and monetary value (RFM), an alternative to the fixed bands.

Clusters are initialized from value quantiles, so results are deterministic. No iteration increases within-cluster
variance, so the clusters are at least as compact as those quantiles. MLlib's KMeans does not accept initial centroids.
Each iteration is one aggregation over all customers; only per-cluster statistics are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.model.analysis import (
    customer_value_order,
    aggregate_by_customer,
    recency_days,
)
from cardmart.model.star import StarSchema
from cardmart.operators.ranking import rank_rows, ntile_from_rank
from cardmart.session import create_small_dataframe
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import new_temp_path

NUM_SEGMENTS = 5
FEATURES = ("txn_count", "total_value", "recency_days")
SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in FEATURES)

# K-means has converged when at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.005


@dataclass(frozen=True)
class KMeansIteration:
    """The result of assigning each point to its nearest centroid in `centres`."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    moved: int


def _scale_features(customers: DataFrame) -> DataFrame:
    """Add log-transformed features standardized to zero mean and unit variance. Constant features become 0."""
    log_cols = [
        F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0)))
        for feature in FEATURES
    ]
    stats = customers.agg(
        *(
            F.array(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in log_cols
        )
    ).first()
    scaled = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_cols, stats)
    ]
    return customers.withColumns(dict(zip(SCALED_FEATURES, scaled)))


def _squared_distances_sql(centroids: np.ndarray) -> str:
    """Build SQL for an array of squared distances from a point to each centroid."""

    def distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(SCALED_FEATURES, centroid)
        )

    return f"array({', '.join(map(distance_sql, centroids.tolist()))})"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    """Build SQL for the zero-based index of a point's nearest centroid."""
    return f"int(array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)}))) - 1"


def _run_iteration(
    points: DataFrame, centroids: np.ndarray, segment_sql: str, prev_segment_sql: str
) -> KMeansIteration:
    """Compute each cluster's mean and size, and count the points whose assignment changed."""
    assigned = points.selectExpr(
        "*", f"{segment_sql} AS segment", f"{prev_segment_sql} AS former"
    )
    cluster_stats = assigned.groupBy("segment").agg(
        F.expr("count(*) AS size"),
        F.expr("count_if(segment != former) AS moved"),
        F.array(*map(F.avg, SCALED_FEATURES)).alias("mean"),
    )
    means = centroids.copy()
    sizes = np.zeros(len(centroids), dtype=int)
    num_reassigned = 0
    for row in cluster_stats.collect():
        means[row.segment], sizes[row.segment] = row.mean, row.size
        num_reassigned += row.moved
    return KMeansIteration(centroids, means, sizes, num_reassigned)


def _update_centroids(points: DataFrame, previous: KMeansIteration) -> np.ndarray:
    """Return the cluster means, reseeding one empty cluster at the farthest point unless all points lie on a centroid."""
    centroids = previous.means.copy()
    if not previous.sizes.all():
        min_distance_sql = (
            f"array_min({_squared_distances_sql(previous.means[previous.sizes > 0])})"
        )
        farthest = points.selectExpr(
            f"max(struct({min_distance_sql} AS gap, {', '.join(SCALED_FEATURES)}))"
        ).first()[0]
        if farthest.gap > 1e-18:
            centroids[np.argmin(previous.sizes)] = farthest[1:]
    return centroids


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansIteration:
    """Run k-means and return the first iteration whose assignments are stable to within CONVERGENCE_THRESHOLD."""
    prev_segment_sql = "value_group"
    initial = _run_iteration(
        points,
        np.zeros((num_segments, len(FEATURES))),
        prev_segment_sql,
        prev_segment_sql,
    )
    previous = initial
    while initial.sizes.any():
        centroids = _update_centroids(points, previous)
        current = _run_iteration(
            points, centroids, _nearest_centroid_sql(centroids), prev_segment_sql
        )
        is_mean_update = previous is not initial and np.array_equal(
            centroids, previous.means
        )
        if (
            is_mean_update
            and current.moved <= CONVERGENCE_THRESHOLD * previous.sizes.sum()
        ):
            break
        previous = current
        prev_segment_sql = _nearest_centroid_sql(centroids)
    return previous


def segment_customers(
    facts: DataFrame, num_segments: int = NUM_SEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Return the customers with their `segment` (1 is the most valuable), and each segment's centroid and size."""
    totals = (
        aggregate_by_customer(facts)
        .select("client_id", "txn_count", "total_value", recency_days())
        .dropna()
    )
    customers = _scale_features(
        rank_rows(totals, customer_value_order()).withColumn(
            "value_group", ntile_from_rank(num_segments) - 1
        )
    )
    points = customers.select(*SCALED_FEATURES, "value_group").persist()
    try:
        result = _fit_kmeans(points, num_segments)
    finally:
        points.unpersist()

    clusters_by_value = np.lexsort(
        (-result.means[:, FEATURES.index("total_value")], result.sizes == 0)
    )
    segment_ids = (np.argsort(clusters_by_value) + 1).tolist()
    segment_sql = f"bigint(array({', '.join(map(str, segment_ids))})[{_nearest_centroid_sql(result.centres)}]) AS segment"
    centroids = [
        {"segment": segment_id, "customers": size, **dict(zip(SCALED_FEATURES, mean))}
        for segment_id, size, mean in zip(
            segment_ids, result.sizes.tolist(), result.means.tolist()
        )
        if size
    ]
    schema = f"segment bigint, customers bigint, {', '.join(f'{name} double' for name in SCALED_FEATURES)}"
    return customers.selectExpr(*totals.columns, segment_sql), create_small_dataframe(
        facts.sparkSession, centroids, schema
    )


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments, write the centroids and sizes, and return the assignments."""
    customers, centroids = segment_customers(
        StarSchema.open(spark, data_dir).transactions
    )
    VersionedTable(
        spark,
        f"{output_dir or new_temp_path(spark, 'customer_behaviour_clusters')}/segment_centres",
    ).write(centroids)
    return customers
