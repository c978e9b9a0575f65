"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cartlake.reports.buyers import PROFILE_INPUTS, buyer_profiles
from cartlake.scratch import materialize, temporary_folder
from cartlake.session import map_concurrently
from cartlake.sources.tables import open_tables

MEASURES = ("recency_days", "order_count", "spend")

# Resolution of the grid that buyers are binned into before k-means, in cells per standard deviation.
CELLS_PER_DEVIATION = 8


def _standardized_log_exprs(profiles: DataFrame) -> list[str] | None:
    """Return Spark SQL for the z-score of each log-transformed feature, or ``None`` if there are no buyers."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in MEASURES]
    moments = profiles.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs]
    ).first()
    if moments[0][0] is None:
        return None
    return [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for expr, (mean, stddev) in zip(log_exprs, moments)
    ]


def _fit_centroids(
    points: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Return the lowest-cost centroids of several k-means runs, since one run can converge to a poor local optimum.

    Buyers are scanned once and aggregated into weighted grid cells. Every iteration of every run then reads
    only those cells, whose count grows very slowly with the number of buyers.
    """
    cell_keys = [
        F.expr(f"floor({name} * {CELLS_PER_DEVIATION})") for name in points.columns
    ]
    cell_mean_sql = ", ".join(f"avg({name})" for name in points.columns)
    cells = points.groupBy(*cell_keys).agg(
        F.expr(f"array({cell_mean_sql}) AS point"), count("*").alias("buyers")
    )
    with temporary_folder(points.sparkSession) as folder:
        materialized = materialize(cells.select("point", "buyers"), folder)
        train_df = materialized.select(
            array_to_vector("point").alias("features"), "buyers"
        )

        def fit(seed: int) -> KMeansModel:
            # The default solver fails when there are fewer distinct points than clusters.
            return KMeans(
                k=num_segments,
                seed=seed,
                weightCol="buyers",
                maxIter=100,
                tol=0.01,
                solver="row",
            ).fit(train_df)

        best_model = min(
            map_concurrently(points.sparkSession, fit, range(num_runs)),
            key=lambda model: model.summary.trainingCost,
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_buyers(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each buyer the ``segment`` of the nearest centroid, using standardized log RFM features."""
    feature_exprs = _standardized_log_exprs(profiles)
    if feature_exprs is None:
        return profiles.withColumn("segment", lit(0))
    feature_cols = [f"axis_{index}" for index in range(len(feature_exprs))]
    points = profiles.selectExpr(
        "*", *[f"{expr} AS {name}" for expr, name in zip(feature_exprs, feature_cols)]
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in _fit_centroids(
            points.select(*feature_cols), num_segments, num_runs
        )
    )
    with_distances = points.selectExpr(
        *profiles.columns, f"array({distances_sql}) AS distances"
    )
    return with_distances.selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return segment_buyers(buyer_profiles(open_tables(spark, data_dir, *PROFILE_INPUTS)))
