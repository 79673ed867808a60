"""Spark session configuration and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect only performance and housekeeping, never results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share most of their generated code, which exceeds the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override ``DEFAULT_SETTINGS``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("boxledger").config(conf=conf).getOrCreate()


def copy_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the config of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def create_scratch_session(spark: SparkSession) -> SparkSession:
    """Create a copy of the session that deletes shuffle files as soon as each query finishes.

    Intended for pipelines that materialize every step and so never reuse shuffle output.
    """
    return copy_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``session`` and its config. A union runs in its left operand's session."""
    return session.range(1).select().limit(0).unionByName(df, allowMissingColumns=True)


def map_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, at_once: int = 4
) -> list:
    """Apply ``action`` to each item in a thread pool, to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
