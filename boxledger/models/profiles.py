"""Cluster vehicles by their share of distance per area, road type and driving band."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
)

from boxledger.functions.numbers import sum_columns
from boxledger.jobs import job
from boxledger.models.training import build_feature_vector
from boxledger.operators.series import find_skewed_keys, apply_per_key
from boxledger.operators.tasks import get_task_count
from boxledger.plans.cleaning import get_counter_readings
from boxledger.plans.distance import last_readings
from boxledger.schema import COUNTERS, KM_COUNTERS, VEHICLE_KEY
from boxledger.session import map_concurrently
from boxledger.sources.folders import checkpoint
from boxledger.sources.stages import write_stage
from boxledger.sources.tables import read_snapshots

SHARE_COLUMNS = tuple(f"share_{counter}" for counter in COUNTERS)

_NUM_PROFILES = 5
_MIN_KM = 100

# k-means converges to a local optimum, so fit it with several seeds concurrently.
_NUM_INITIALIZATIONS = 8
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100


def compute_counter_shares(snapshots: DataFrame) -> DataFrame:
    """Compute counter shares from each term's last reading, per vehicle with at least ``_MIN_KM``."""
    get_last_readings = partial(last_readings, through=KM_COUNTERS[-1])
    readings = get_counter_readings(snapshots)
    skewed_keys = find_skewed_keys(snapshots, VEHICLE_KEY)
    if get_task_count(snapshots.sparkSession, skewed_keys.ordinary_rows):
        # Repartition the small result into fewer partitions, since k-means scans it repeatedly.
        terms = apply_per_key(readings, get_last_readings, skewed_keys).repartition(
            *VEHICLE_KEY
        )
    else:
        terms = get_last_readings(readings)
    vehicles = terms.groupBy(*VEHICLE_KEY).agg(
        *(
            F.sum(greatest(km, lit(0))).cast("decimal(18,2)").alias(km)
            for km in KM_COUNTERS
        )
    )
    total = col("total_km")
    with_total = vehicles.withColumn(
        "total_km", sum_columns(KM_COUNTERS).cast("decimal(18,2)")
    )
    shares = (
        (col(km) / total).cast("double").alias(name)
        for km, name in zip(KM_COUNTERS, SHARE_COLUMNS)
    )
    return with_total.where(total >= _MIN_KM).select(
        *VEHICLE_KEY, total.cast("double"), *shares
    )


def assign_profiles(shares: DataFrame, n_clusters: int = _NUM_PROFILES) -> DataFrame:
    """Add ``profile`` from the best of several k-means fits. ``shares`` is scanned repeatedly."""
    n_clusters = shares.select(*SHARE_COLUMNS).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return shares.withColumn("profile", lit(0))
    dataset = shares.select(
        "*", build_feature_vector([col(name) for name in SHARE_COLUMNS])
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
        )
        return kmeans.setPredictionCol("profile").fit(dataset)

    models = map_concurrently(
        shares.sparkSession,
        fit,
        range(_NUM_INITIALIZATIONS),
        at_once=_NUM_INITIALIZATIONS,
    )
    models.sort(key=lambda model: model.summary.trainingCost)
    valid_models = (
        m
        for m in models
        if sum(size > 0 for size in m.summary.clusterSizes) == n_clusters
    )
    return next(valid_models, models[0]).transform(dataset).drop("features")


def profile_vehicles(snapshots: DataFrame, target: str | None = None) -> DataFrame:
    """Return each vehicle's profile and its Euclidean distance from that profile's centroid.

    Centroids and cluster sizes are written to the ``profile_means`` stage.
    """
    clustered = assign_profiles(checkpoint(compute_counter_shares(snapshots)))
    means = clustered.groupBy("profile").agg(
        count("*").alias("vehicles"), *(avg(name).alias(name) for name in SHARE_COLUMNS)
    )
    stored_means = write_stage(means, "profile_means", target)
    # Small enough to broadcast: one row per profile.
    centroids = broadcast(
        stored_means.select("profile", struct(*SHARE_COLUMNS).alias("mean"))
    )
    distance = sqrt(sum((col(name) - col("mean")[name]) ** 2 for name in SHARE_COLUMNS))
    with_centroid = clustered.join(centroids, "profile")
    return with_centroid.select(
        *VEHICLE_KEY, "total_km", "profile", distance.alias("distance")
    )


@job
def driving_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster vehicles into five profiles by area, road type and driving band."""
    return profile_vehicles(read_snapshots(spark, data_dir), target)
