"""Cluster pickup zones by their hourly demand profile using weighted k-means."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log,
    min_by,
    pmod,
    xxhash64,
)

from farehouse.errors import ConvergenceError
from farehouse.schema import PICKUP
from farehouse.session import create_empty_df
from farehouse.sources.scratch import materialize

Centres = list[list[float]]

_ZONE_COLUMN = "pu_location_id"
_HOURS = range(24)
_RESULT_SCHEMA = {
    _ZONE_COLUMN: "int",
    "trips": "bigint",
    "cluster_id": "int",
    "distance": "double",
}
_CONVERGENCE_TOLERANCE = 1e-12


def cluster_zones(
    trips: DataFrame,
    num_clusters: int = 4,
    seed: int = 0,
    num_runs: int = 64,
    max_steps: int = 500,
) -> DataFrame:
    """Return each zone's cluster, numbered by lowest zone ID, and its distance to the centroid.

    A zone's profile is the fraction of its pickups in each hour, and its weight is its trip count.
    All `num_runs` random initializations share one aggregation per iteration, and the run with the
    lowest cost is selected. Only per-cluster summaries are collected to the driver.
    """
    profiles = materialize(build_zone_profiles(trips))
    if profiles.isEmpty():
        return create_empty_df(trips.sparkSession, _RESULT_SCHEMA)
    converged_runs = _run_kmeans(
        profiles,
        _init_kmeans_plus_plus(profiles, num_clusters, seed, num_runs),
        max_steps,
    )
    best_run = min(
        converged_runs, key=lambda clusters: sum(cluster.cost for cluster in clusters)
    )
    centroids = [
        cluster.centre
        for cluster in sorted(best_run, key=lambda cluster: cluster.lowest_zone)
    ]
    assignments_df = _assign_clusters(profiles, {0: centroids})
    return assignments_df.withColumn("cluster_id", col("cluster") + 1).select(
        *_RESULT_SCHEMA
    )


def build_zone_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's trip count (`trips`) and hourly pickup distribution (`profile`)."""
    hourly_shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        trips.filter(f"{_ZONE_COLUMN} IS NOT NULL")
        .groupBy(_ZONE_COLUMN, F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy(_ZONE_COLUMN)
        .agg(
            F.sum("count").alias("trips"),
            expr(f"array({hourly_shares_sql})").alias("profile"),
        )
    )


def _init_kmeans_plus_plus(
    profiles: DataFrame, num_clusters: int, seed: int, num_runs: int
) -> dict[int, Centres]:
    """Sample each run's initial centroids with k-means++, at most one per distinct profile."""
    centroids_by_run: dict[int, Centres] = {run_id: [] for run_id in range(num_runs)}
    weight = col("trips") * coalesce(col("distance") ** 2, lit(1.0))
    for cluster_index in range(num_clusters):
        uniform = (
            pmod(xxhash64(lit([seed, cluster_index]), "start", _ZONE_COLUMN), 2**52) + 1
        ) / 2**52
        # Weighted sampling: take the minimum of independent exponential draws with rate `weight`.
        sampled_profile = min_by("profile", -log(uniform) / weight)
        candidates_df = _assign_clusters(profiles, centroids_by_run).filter(weight > 0)
        for run_id, profile in (
            candidates_df.groupBy("start").agg(sampled_profile).collect()
        ):
            centroids_by_run[run_id].append(profile)
    return centroids_by_run


def _run_kmeans(
    profiles: DataFrame, active_centroids: Mapping[int, Centres], max_steps: int
) -> list[list[Row]]:
    """Run Lloyd's algorithm until every run converges, and return each run's cluster summaries."""
    converged_runs = []
    for _ in range(max_steps):
        previous_centroids = active_centroids
        active_centroids = {}
        for run_id, clusters in _summarize_clusters(
            _assign_clusters(profiles, previous_centroids)
        ).items():
            centroids = [cluster.centre for cluster in clusters]
            if len(centroids) < len(previous_centroids[run_id]):
                furthest_profile = max(cluster.furthest for cluster in clusters).profile
                active_centroids[run_id] = centroids + [furthest_profile] * (
                    len(previous_centroids[run_id]) - len(centroids)
                )
            elif np.allclose(
                centroids,
                previous_centroids[run_id],
                rtol=0,
                atol=_CONVERGENCE_TOLERANCE,
            ):
                converged_runs.append(clusters)
            else:
                active_centroids[run_id] = centroids
        if not active_centroids:
            return converged_runs
    raise ConvergenceError(f"the clusters still move after {max_steps} steps")


def _assign_clusters(
    profiles: DataFrame, centroids_by_run: Mapping[int, Centres]
) -> DataFrame:
    """Add the nearest centroid's index (`cluster`) and `distance` for each run (`start`)."""
    centroids_df = profiles.sparkSession.createDataFrame(
        pa.table(
            {
                "start": list(centroids_by_run),
                "centres": list(centroids_by_run.values()),
            }
        ),
        "start int, centres array<array<double>>",
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    candidate_sql = (
        f"named_struct('distance', sqrt({squared_distance_sql}), 'cluster', place)"
    )
    nearest_sql = f"inline(array(array_min(transform(centres, (centre, place) -> {candidate_sql}))))"
    return (
        profiles.selectExpr(
            "*", f"explode(array({', '.join(map(str, centroids_by_run))})) AS start"
        )
        .join(broadcast(centroids_df), "start")
        .selectExpr(*profiles.columns, "start", nearest_sql)
    )


def _summarize_clusters(assignments_df: DataFrame) -> dict[int, list[Row]]:
    """Collect one summary row per non-empty cluster, grouped by run and sorted by cluster index."""
    weighted_means_sql = ", ".join(
        f"sum(trips * profile[{hour}]) / sum(trips)" for hour in _HOURS
    )
    summaries_df = assignments_df.groupBy("start", "cluster").agg(
        expr(f"array({weighted_means_sql}) AS centre"),
        expr("sum(trips * distance * distance) AS cost"),
        expr("max(struct(distance, profile)) AS furthest"),
        F.min(_ZONE_COLUMN).alias("lowest_zone"),
    )
    clusters_by_run = defaultdict(list)
    for cluster in sorted(summaries_df.collect()):
        clusters_by_run[cluster.start].append(cluster)
    return clusters_by_run
