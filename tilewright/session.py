"""SparkSession builder with library defaults, and helpers that work with any session."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Spark defaults to 64 MB per batch, and each of a task's Python workers holds several copies.
ARROW_BATCH_BYTES = 4 << 20


def build_session(
    app_name: str = "tilewright", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources come from ``conf`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as its number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a partition count for small, compute-heavy inputs that AQE would coalesce to one."""
    return max(core_count(spark), row_count // rows_per_task)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already has a limit configured.

    The setting is not restored, because Spark only reads it at execution time.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ARROW_BATCH_BYTES)


@contextmanager
def unless_configured(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Temporarily set a SQL config value, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily default file listing to one task per core instead of one per path."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return unless_configured(spark, key, core_count(spark))


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Call ``func`` on each item in its own thread, so small independent jobs share the cluster."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
