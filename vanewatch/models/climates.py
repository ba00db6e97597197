"""Climate clustering: k-means over each city's mean temperature, humidity and wind speed."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.weather import has_valid_metrics
from vanewatch.operators.climate import METRIC_MEAN_COLUMNS
from vanewatch.sources.workspace import checkpoint_eagerly

# Features with a smaller standard deviation across cities are constant apart from floating-point noise.
_MIN_STDDEV = 1e-9


def build_city_profiles(
    observations: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Return the mean of each metric for non-null cities with at least `min_observations` valid observations."""
    return (
        observations.where(F.col("city").isNotNull() & has_valid_metrics())
        .groupBy("city")
        .agg(
            F.count("*").alias("rows"),
            *[
                F.avg(metric).alias(mean_col)
                for metric, mean_col in METRIC_MEAN_COLUMNS.items()
            ]
        )
        .where(F.col("rows") >= min_observations)
        .drop("rows")
    )


def cluster_climates(
    observations: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return the output of `build_city_profiles` with a zero-based `cluster` column.

    Features are scaled to unit variance so that no metric dominates. K-means can converge to a poor local optimum, so
    the best of `num_runs` seeded runs is used.
    """
    profiles = checkpoint_eagerly(build_city_profiles(observations))
    stddevs = (
        profiles.agg(
            *[F.stddev_pop(name).alias(name) for name in METRIC_MEAN_COLUMNS.values()]
        )
        .first()
        .asDict()
    )
    scaled_cols = [
        F.col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_cols:
        return profiles.withColumn("cluster", F.lit(0))

    features = profiles.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
            features
        )
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
