"""Segment customers by k-means clustering on log-transformed link counts.

Rows with identical counts are aggregated into one weighted point. Several runs are seeded, fitted
and compared in parallel on all points. Each iteration is a single Spark aggregation that collects
only the centroids and their costs to the driver.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.operators.sizes import is_small
from clientloom.sources.scratch import stage

NUM_INITIALIZATIONS = 16
# Convergence tolerances for the relative decrease in cost: the best run continues on any decrease
# beyond rounding error, while the others must improve by more than _GAIN.
_ROUNDING, _GAIN = 1e-9, 1e-3

Centroids = list[list[float]]

_log = logging.getLogger(__name__)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, so the generated code is identical across iterations."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _with_nearest_centroid(df: DataFrame) -> DataFrame:
    """Add each point's nearest centroid index as ``segment``, and its squared ``distance``."""
    squared_diffs = "zip_with(point, centre, (p, c) -> (p - c) * (p - c))"
    distances = f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (sum, d) -> sum + d))"
    return df.selectExpr("*", f"{distances} AS distances").selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )


def _assign_clusters(
    points: DataFrame, centroids_by_run: dict[str, Centroids]
) -> DataFrame:
    exploded_runs = F.explode(
        _nested_literal(centroids_by_run, "map<string, array<array<double>>>")
    )
    return _with_nearest_centroid(
        points.select("*", exploded_runs.alias("start", "centres"))
    )


def _init_centroids(points: DataFrame, n_segments: int) -> dict[str, Centroids]:
    """Seed each run with k-means++, sampling by weight times squared nearest-centroid distance."""
    centroids_by_run = {str(i): [] for i in range(NUM_INITIALIZATIONS)}
    for step in range(n_segments):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("start", "centres", "point"), 11) + 1
        ) / 2**53
        sampling_weight = F.col("weight") * (F.col("distance") if step else 1)
        candidates = (
            _assign_clusters(points, centroids_by_run)
            .filter(sampling_weight > 0)
            .groupBy("start")
        )
        for run, point in candidates.agg(
            F.max_by("point", F.log(uniform) / sampling_weight)
        ).collect():
            centroids_by_run[run].append(point)
    return centroids_by_run


def _fit_centroids(
    points: DataFrame, n_segments: int, max_iterations: int
) -> Centroids:
    """Iterate each run to convergence or ``max_iterations``; return the lowest-cost centroids."""
    active_runs, results = _init_centroids(points, n_segments), {}
    weight = F.col("weight")
    dimensions = range(len(active_runs["0"][0]))
    mean = F.array(
        [F.sum(F.col("point")[dim] * weight) / F.sum(weight) for dim in dimensions]
    )
    for _ in range(max_iterations):
        by_segment = _assign_clusters(points, active_runs).groupBy("start", "segment")
        segment_stats = by_segment.agg(mean, F.sum(weight * F.col("distance")))
        costs, centroids = defaultdict(float), defaultdict(list)
        for run, _, centroid, cost in sorted(segment_stats.collect()):
            costs[run] += cost
            centroids[run].append(centroid)
        improvements = {
            run: results.get(run, [math.inf])[0] - costs[run] for run in centroids
        }
        results |= {run: (costs[run], centroids[run]) for run in centroids}
        best_run = min(results, key=results.get)
        tolerances = {
            r: costs[r] * (_ROUNDING if r == best_run else _GAIN) for r in centroids
        }
        if not (
            active_runs := {
                r: centroids[r] for r in centroids if improvements[r] > tolerances[r]
            }
        ):
            break
    if best_run in active_runs:
        _log.warning(
            "The segments had not converged after %d iterations", max_iterations
        )
    return sorted(results[best_run][1], key=sum)


def with_segments(
    df: DataFrame, count_cols: Sequence[str], n_segments: int, max_iterations: int = 100
) -> DataFrame:
    """Add a ``segment`` column, numbered from least to most active. The input is read twice."""
    features_df = df.withColumn("point", F.array(*map(F.log1p, count_cols)))
    points = stage(features_df.groupBy("point").agg(F.count("*").alias("weight")))
    points = points.coalesce(1) if is_small(points) else points
    centroids = (
        [] if points.isEmpty() else _fit_centroids(points, n_segments, max_iterations)
    )
    with_centroids = features_df.withColumn(
        "centres", _nested_literal(centroids, "array<array<double>>")
    )
    return _with_nearest_centroid(with_centroids).select(*df.columns, "segment")
