"""Cluster stops by how their delays vary over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import utc_hour_of_day
from trackside.rail.visits import get_measured_calls

# Periods of the day, as inclusive ranges of UTC hours.
PERIODS = {
    "morning_s": (0, 9),
    "midday_s": (10, 14),
    "peak_s": (15, 18),
    "evening_s": (19, 23),
}

_SEEDS = range(10)


def build_stop_profiles(visits: DataFrame) -> DataFrame:
    """Compute the mean delay per stop and period, imputing gaps with the stop's overall mean."""
    hour = utc_hour_of_day(F.col("aimed_departure_s"))
    delay = F.col("delay_s")
    means = [
        F.coalesce(F.avg(F.when(hour.between(*hours), delay)), F.avg(delay)).alias(
            period
        )
        for period, hours in PERIODS.items()
    ]
    return get_measured_calls(visits).groupBy("stop_ref").agg(*means)


def _fit_kmeans(features_df: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(k=n_clusters, seed=seed, maxIter=200, tol=0.1).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model


def cluster_profiles(profiles: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Add ``cluster_id`` to materialized ``profiles`` using k-means on unscaled delay seconds."""
    n_clusters = profiles.select(*PERIODS).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(PERIODS), outputCol="features"
    ).transform(profiles)
    clustered = _fit_kmeans(features_df, n_clusters).transform(features_df)
    return clustered.select(*profiles.columns, F.col("prediction").alias("cluster_id"))
