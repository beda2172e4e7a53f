"""Audience demographic models for lines and campaigns."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.measures import safe_divide, total
from adtally.functions.text import clean_label
from adtally.operators.joins import lookup
from adtally.operators.raking import rake
from adtally.runtime.concurrency import run_concurrently
from adtally.runtime.scratch import materialize
from adtally.sources.tables import ENGAGEMENT, GOLD_AGE, GOLD_GENDER, Table
from adtally.sources.warehouse import Warehouse, LocationsLike

logger = logging.getLogger(__name__)

AGE_BANDS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")

# K-means finds a local optimum, so it is started from several seeds and the best fit is kept.
_KMEANS_SEEDS = (1, 2, 3)


def age_gender_raking(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Estimate each campaign's joint age and gender distribution from its two curated marginals.

    Raking starts from the network-wide joint distribution and alternately scales it to the
    campaign's age and gender shares until both match, preserving the network's association.
    """
    warehouse = Warehouse(spark, where)
    network_totals = (
        _filter_delivered(warehouse.current(ENGAGEMENT))
        .groupBy("age_band", clean_label("gender").alias("gender"))
        .agg(F.sum("impressions").alias("impressions"))
    )
    age_shares = _campaign_shares(warehouse, GOLD_AGE, "age_band", "age_share")
    gender_shares = _campaign_shares(warehouse, GOLD_GENDER, "gender", "gender_share")
    cells = (
        lookup(
            age_shares.join(gender_shares, "campaign_id"),
            network_totals,
            ["age_band", "gender"],
        )
        .withColumn("share", 1 + F.coalesce("impressions", F.lit(0)))
        .drop("impressions")
    )
    raked = rake(
        cells,
        "campaign_id",
        "share",
        {"age_band": "age_share", "gender": "gender_share"},
    )
    return raked.select("campaign_id", "age_band", "gender", "share")


def line_audience_clusters(
    spark: SparkSession, where: LocationsLike, clusters: int = 4
) -> DataFrame:
    """Cluster lines by the age distribution of their impressions for peer comparison.

    ``distance`` is the Euclidean distance from the line's six age shares to its cluster centroid.
    """
    band_impressions = [
        F.when(F.col("age_band") == band, F.col("impressions")) for band in AGE_BANDS
    ]
    shares = F.array(
        *(
            safe_divide(total(column), F.sum("impressions"))
            for column in band_impressions
        )
    )
    lines = materialize(
        _filter_delivered(Warehouse(spark, where).current(ENGAGEMENT))
        .where(F.col("age_band").isin(*AGE_BANDS))
        .groupBy("line_id")
        .agg(F.sum("impressions").alias("impressions"), shares.alias("profile")),
        "age-profiles",
    ).withColumn("features", array_to_vector(F.col("profile")))

    # Cap the number of clusters at the number of distinct profiles.
    clusters = lines.select("profile").distinct().limit(clusters).count()
    if clusters < 2:
        single_cluster_cols = {"cluster": F.lit(0), "distance": F.lit(0.0)}
        return lines.select("line_id", "impressions").withColumns(single_cluster_cols)

    assignments = _fit_best_kmeans(lines, clusters).transform(lines)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[band]) for band in range(len(AGE_BANDS)))
    )
    centroids = assignments.groupBy("cluster").agg(mean_profile.alias("mean"))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "line_id", "impressions", "cluster", distance.alias("distance")
    )


def _filter_delivered(df: DataFrame) -> DataFrame:
    return df.where(F.col("impressions") > 0)


def _campaign_shares(
    warehouse: Warehouse, table: Table, dimension_col: str, output_col: str
) -> DataFrame:
    impressions = F.sum("impressions")
    return (
        _filter_delivered(warehouse.read(table))
        .dropna(subset="campaign_id")
        .select(*table.keys, "campaign_id", "impressions")
        .distinct()
        .groupBy("campaign_id", dimension_col)
        .agg(impressions.alias("impressions"))
        .withColumn(
            output_col,
            safe_divide(
                "impressions", impressions.over(Window.partitionBy("campaign_id"))
            ),
        )
        .drop("impressions")
    )


def _fit_best_kmeans(lines: DataFrame, clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=clusters, seed=seed, predictionCol="cluster", tol=1e-3).fit(
            lines
        )

    models = run_concurrently(lines.sparkSession, fit, _KMEANS_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= best_model.getMaxIter():
        logger.warning(
            "the clusters had not settled after %d steps", best_model.getMaxIter()
        )
    return best_model
