"""Engine segmentation: k-means on log horsepower and log displacement, weighted by listing count.

MLlib's k-means ignores weights during initialisation, so a few outliers can take most of the
centroids. This module initialises centroids from a fixed-size weighted grid instead, then refines
them over all engines in Spark.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    atan,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    struct,
)

from forecourt.operators.cleaning import clean
from forecourt.sources.tables import ENGINE_FIELDS, read_table
from forecourt.sources.workspace import checkpoint

NUM_SEGMENTS = 8
AXES = ["x", "y"]

# Maximum number of grid cells per axis, regardless of the number of engines.
GRID_STEPS = 64
GRID_RESTARTS = 12
GRID_ITERATIONS = 15

# Stop refining once an iteration reduces the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002


def segment_engines(
    engines: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add ``segment``, ``centre_hp`` and ``centre_ed`` to engines with a ``listing_count``."""
    log_features = {"x": log("horsepower"), "y": log("engine_displacement")}
    points = checkpoint(engines.withColumns(log_features))
    cells = _compute_centroids(points, _grid_cell(points))
    if cells.empty:
        centroids = np.zeros((1, 2))
    else:
        centroids = _refine_centroids(
            points, _init_centroids(cells, num_segments, seed)
        )
    return points.withColumn("nearest", _nearest_centroid(centroids)).select(
        *engines.columns,
        "nearest.segment",
        exp("nearest.x").alias("centre_hp"),
        exp("nearest.y").alias("centre_ed"),
    )


def engine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listed engine to one of eight segments, numbered by ascending horsepower."""
    listings = clean(read_table(spark, data_dir, "listings"), ENGINE_FIELDS)
    return segment_engines(
        listings.groupBy(*ENGINE_FIELDS).agg(count("*").alias("listing_count"))
    )


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run weighted Lloyd iterations until the cost converges."""
    previous_cost = np.inf
    while True:
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        cost = F.sum(col("nearest.distance") * col("listing_count")).alias("cost")
        updated = _compute_centroids(assigned, col("nearest.segment"), cost)
        centroids = updated[AXES].to_numpy()
        if updated["cost"].sum() >= previous_cost * (1 - CONVERGENCE_TOLERANCE):
            return centroids
        previous_cost = updated["cost"].sum()


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the nearest centroid as a struct of squared ``distance``, ``segment``, ``x``, ``y``."""
    candidates = [
        struct(
            ((col("x") - x) ** 2 + (col("y") - y) ** 2).alias("distance"),
            lit(segment).alias("segment"),
            lit(x).alias("x"),
            lit(y).alias("y"),
        )
        for segment, (x, y) in enumerate(centroids.tolist())
    ]
    return array_min(array(candidates))


def _compute_centroids(
    points: DataFrame, group_key: Column, *extra_aggs: Column
) -> pd.DataFrame:
    """Compute the weighted centroid and ``weight`` of each grid cell or segment, sorted by ``x``."""
    centroid = [_weighted_mean(col(axis)).alias(axis) for axis in AXES]
    weight = F.sum("listing_count").alias("weight")
    groups = points.groupBy(group_key.alias("group")).agg(
        *centroid, weight, *extra_aggs
    )
    return groups.drop("group").toPandas().sort_values(AXES)


def _grid_cell(points: DataFrame) -> Column:
    """Bin points on a grid that is finest near their weighted mean but covers the whole plane."""
    x, y = col("x"), col("y")
    moments = points.agg(*map(_weighted_mean, (x, y, x * x + y * y))).first()
    mean_x, mean_y, mean_square = (moment or 0.0 for moment in moments)
    radius = max(mean_square - mean_x**2 - mean_y**2, 1e-12) ** 0.5
    offsets = ((x - mean_x) / radius, (y - mean_y) / radius)
    return struct(*[floor(atan(offset) / np.pi * GRID_STEPS) for offset in offsets])


def _init_centroids(cells: pd.DataFrame, num_segments: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs over the grid cells."""
    positions = cells[AXES].to_numpy()
    weights = cells["weight"].to_numpy()
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((positions[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        seed_weights = weights
        while len(centroids) < num_segments and seed_weights.sum() > 0:
            centroids = np.vstack(
                [centroids, rng.choice(positions, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ positions / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    runs = [run_kmeans() for _ in range(GRID_RESTARTS)]
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("listing_count")) / F.sum("listing_count")
