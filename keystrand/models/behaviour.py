"""Cluster series by their rates of jumps, unchanged values and missing values, so each cluster can be tuned separately."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystrand.functions.numbers import is_finite
from keystrand.operators.alerts import ARRIVAL_ORDER, SERIES_KEY, step
from keystrand.operators.scan import last_non_null_before, scan
from keystrand.sources.literals import from_rows

FEATURE_COLUMNS = ("jump_share", "flat_share", "missing_share")

Centroid = tuple[float, ...]


def build_profiles(
    readings: DataFrame, jump_threshold: float = 1.0, min_steps: int = 20
) -> DataFrame:
    """Compute jump, unchanged and missing rates for each series with enough steps between finite readings."""
    cleaned = readings.withColumn(
        "usable", F.when(is_finite(F.col("reading")), F.col("reading"))
    )
    delta = step("before", "usable")
    step_count = F.col("steps")
    return (
        scan(
            cleaned,
            SERIES_KEY,
            ARRIVAL_ORDER,
            {"before": last_non_null_before(F.col("usable"))},
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(delta).alias("steps"),
            F.try_divide(F.count_if(delta > jump_threshold), F.count(delta)).alias(
                "jump_share"
            ),
            F.try_divide(F.count_if(delta == 0), F.count(delta)).alias("flat_share"),
            (F.count_if(F.col("usable").isNull()) / F.count("*")).alias(
                "missing_share"
            ),
        )
        .where(step_count >= min_steps)
        .drop(step_count)
    )


def fit_centroids(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> list[Centroid]:
    """Fit up to ``num_clusters`` k-means centroids to the profiles, sorted by ascending jump rate."""
    distinct_profiles = (
        profiles.select(*FEATURE_COLUMNS).distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        return sorted(map(tuple, distinct_profiles))
    features = profiles.select(
        array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, tol=1e-3).fit(features)
    return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())


def centroids_to_df(spark: SparkSession, centroids: list[Centroid]) -> DataFrame:
    """Convert centroids to a DataFrame with one row per ``cluster``."""
    schema = ", ".join(
        ["cluster int", *[f"{feature} double" for feature in FEATURE_COLUMNS]]
    )
    return from_rows(
        spark,
        [(cluster_id, *centroid) for cluster_id, centroid in enumerate(centroids)],
        schema,
    )


def assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add ``cluster``, the index of the centroid nearest to each profile."""
    distances = F.array(
        *[
            sum(
                (F.col(feature) - value) ** 2
                for feature, value in zip(FEATURE_COLUMNS, centroid)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return profiles.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
