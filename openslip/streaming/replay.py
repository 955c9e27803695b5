"""Replay static tables through a streaming job for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from openslip.session import get_listing_parallelism_conf, preferring, run_concurrently
from openslip.sinks.files import export_csv_files
from openslip.streaming.inbox import Inbox
from openslip.streaming.runner import watch_table
from openslip.workspace import Scratch, make_folder, list_subfolders

DEFAULT_DELIVERY_COUNT = 3


def replay(
    job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay tables through a job, one stream per table, split into deliveries regardless of event time.

    The job stops after each delivery and restarts for the next, as a scheduled job would.
    """
    spark = tables[0].sparkSession

    def stage_deliveries(table: DataFrame) -> _LandingZone:
        zone = _LandingZone(spark, scratch)
        with_delivery = table.withColumn(
            "delivery", _assign_delivery_number(table, delivery_count)
        )
        with_delivery.write.partitionBy("delivery").parquet(zone.waiting)
        if not list_subfolders(spark, zone.waiting):
            # A file with no rows still triggers a batch, so the job creates its tables.
            table.write.parquet(zone.watched, mode="append")
        return zone

    with Scratch(spark, "landing") as scratch:
        zones = run_concurrently(
            spark, *[partial(stage_deliveries, table) for table in tables]
        )
        streams = [
            watch_table(spark, zone.watched, table.schema)
            for zone, table in zip(zones, tables, strict=True)
        ]
        _run_deliveries(spark, partial(job, *streams), zones, delivery_count)


def replay_as_files(
    job: Callable[[DataFrame], StreamingQuery],
    csv_files: DataFrame,
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Like ``replay``, but write each body as a CSV file and pass the job a stream of file rows."""
    spark = csv_files.sparkSession
    with Scratch(spark, "landing") as scratch:
        zone = _LandingZone(spark, scratch)
        export_csv_files(
            csv_files,
            zone.waiting,
            subfolder=_assign_delivery_number(csv_files, delivery_count),
        )
        inbox = Inbox(spark, zone.watched, scratch.new_path())
        _run_deliveries(spark, lambda: job(inbox.stream()), [zone], delivery_count)


class _LandingZone:
    """A stream's source directory, plus a staging directory with one subdirectory per pending delivery."""

    def __init__(self, spark: SparkSession, scratch: Scratch):
        self._spark = spark
        self._scratch = scratch
        self.waiting = scratch.new_path()
        self.watched = make_folder(spark, scratch.new_path())

    def land_next(self) -> None:
        for name in list_subfolders(self._spark, self.waiting)[:1]:
            self._scratch.rename(
                f"{self.waiting}/{name}",
                f"{self.watched}/{name.removeprefix('delivery=')}",
            )


def _run_deliveries(
    spark: SparkSession,
    start_query: Callable[[], StreamingQuery],
    zones: list[_LandingZone],
    delivery_count: int,
) -> None:
    # With artifact isolation enabled, every restart would recompile the job's code and relaunch its Python workers.
    with preferring(
        spark,
        get_listing_parallelism_conf(spark)
        | {"spark.sql.artifact.isolation.enabled": False},
    ):
        for _ in range(delivery_count):
            for zone in zones:
                zone.land_next()
            start_query().awaitTermination()


def _assign_delivery_number(table: DataFrame, delivery_count: int) -> Column:
    """Assign each row a delivery number by hashing all of its columns."""
    return F.pmod(F.xxhash64(*table.columns), delivery_count)
