"""Helpers for starting a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# The cluster configuration takes precedence over these defaults.
_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
}
# Opening and listing files is much faster on local disk than on the object stores Spark's defaults assume.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def start_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for openslip jobs. Its settings do not affect job results."""
    builder = SparkSession.builder.appName("openslip").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in (
        _DEFAULTS | _LOCAL_DEFAULTS if is_local_mode(spark) else _DEFAULTS
    ).items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks can access the driver process and its disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from input size."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may scale up, so use the shuffle partition count as an estimate of its maximum size.
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already explicitly set."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, str(settings[name]))
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def get_listing_parallelism_conf(spark: SparkSession) -> dict[str, int]:
    """Return a config that caps listing parallelism, as Spark would otherwise run one task per file or partition."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
            spark
        )
    }


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
