"""Incremental updates to archive-loaded tables: merging new archives and retracting incorrect ones.

Both operations produce the same table names, columns and rows as a full load of the resulting set of archives.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.datasets import (
    ARCHIVE_COLUMNS,
    ARCHIVE_LINEAGE_COLUMNS,
    DATASETS,
    Dataset,
)
from openslip.errors import DeliveryError
from openslip.loading.delivery import (
    DATE_FORMATS_TABLE,
    REJECTED_ARCHIVES_TABLE,
    Delivery,
    extra_column_exprs,
    unpacked,
    exclude_archives,
)
from openslip.loading.merging import VersionedTable
from openslip.operators.joins import null_safe_join, anti_join_keys
from openslip.operators.skew import find_hot_keys
from openslip.operators.versions import rank_versions
from openslip.session import run_concurrently
from openslip.settings import get_bool_setting
from openslip.sinks.incremental import BatchLog, RunningTotals
from openslip.sinks.namespace import Namespace
from openslip.sources.archives import with_archive_path
from openslip.sources.inference import (
    column_types,
    infer_columns,
    build_table_schemas,
    classify_values,
)
from openslip.workspace import Scratch


def merge_archives(archives: DataFrame, namespace: Namespace) -> None:
    """Merge archives into an empty or populated namespace, skipping already loaded ones without unpacking them.

    Invalid archives are added to ``refused_archives``. The schema evolves: new CSV columns are added and existing
    column types are widened as needed. The merge is idempotent and safe to retry after a crash.
    The ``guessDates`` setting has the same effect as in a full load.
    """
    guess_dates = get_bool_setting(namespace.spark, "guessDates")
    targets = [_ArchiveMergeTarget(namespace, dataset) for dataset in DATASETS]
    loaded_open_archives, loaded_receipt_archives = run_concurrently(
        namespace.spark, *[target.begin for target in targets]
    )
    new_archives = exclude_archives(
        with_archive_path(archives),
        loaded_open_archives.intersect(loaded_receipt_archives),
    )
    with unpacked(new_archives, guess_dates=guess_dates) as delivery:
        _upsert_report_rows(
            namespace, REJECTED_ARCHIVES_TABLE, delivery.refused, delivery
        )
        if guess_dates:
            _upsert_report_rows(
                namespace, DATE_FORMATS_TABLE, delivery.date_formats(), delivery
            )
            for dataset in DATASETS:
                _upsert_report_rows(
                    namespace, dataset.rejects_name, delivery.rejects(dataset), delivery
                )
        run_concurrently(
            namespace.spark, *[partial(target.merge, delivery) for target in targets]
        )


def retract_archives(retracted_ids: DataFrame, namespace: Namespace) -> None:
    """Delete records whose ``archive_id`` is in ``retracted_ids`` from all four tables and re-rank the rest.

    No archives are read. Datasets with no matching records are left unchanged, so this is idempotent.
    """
    retracted_ids = retracted_ids.select(F.col("archive_id").cast("long")).distinct()

    def retract_from_dataset(dataset: Dataset) -> None:
        if not namespace.has(dataset.name):
            raise DeliveryError(
                f"Nothing has been loaded into {namespace.name}.{dataset.name}."
            )
        versions = VersionedTable(namespace, dataset).all_versions()
        current, history = (
            namespace.table(name).select("archive_id")
            for name in (dataset.name, dataset.history_name)
        )
        if (
            current.union(history)
            .distinct()
            .join(retracted_ids, "archive_id", "semi")
            .isEmpty()
        ):
            return
        remaining = anti_join_keys(
            versions, retracted_ids, "archive_id", ["member_no", "index"]
        ).select(versions.columns)
        extra_types = infer_columns(_explode_extra_fields(remaining, dataset)).get(
            dataset.name, {}
        )
        with Scratch(namespace.spark, "ranking") as scratch:
            ranked = rank_versions(
                remaining,
                ARCHIVE_LINEAGE_COLUMNS,
                find_hot_keys(versions, ["id"]),
                scratch,
            )
            namespace.replace_versions(
                dataset, ranked, extra_column_exprs(dataset, extra_types)
            )

    run_concurrently(
        namespace.spark,
        *[partial(retract_from_dataset, dataset) for dataset in DATASETS],
    )


def summarize_retraction(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare a dataset's ranked rows before and after a retraction, returning each id's current row and outcome.

    ``action`` is removed, restored or kept; ``withdrawn`` and ``history_rows`` count deleted and superseded records.
    """
    lineage = F.struct(*ARCHIVE_LINEAGE_COLUMNS)
    before_by_id = before.groupBy("id").agg(
        F.count("*").alias("had"), F.min_by(lineage, "row_num").alias("old_origin")
    )
    after_by_id = after.groupBy("id").agg(
        F.count("*").alias("has"),
        F.min_by(F.struct(*after.drop("id").columns), "row_num").alias("current"),
    )
    joined = (
        null_safe_join(before_by_id, after_by_id, ["id"], "left")
        .select("*", "current.*")
        .fillna(0, "has")
    )
    action = (
        F.when(F.col("has") == 0, "removed")
        .when(lineage == F.col("old_origin"), "kept")
        .otherwise("restored")
    )
    return joined.select(
        "id",
        action.alias("action"),
        (F.col("had") - F.col("has")).alias("withdrawn"),
        F.greatest(F.col("has") - 1, F.lit(0)).alias("history_rows"),
        "current.*",
    )


class _ArchiveMergeTarget:
    """Merge state for one dataset: its tables, the archives loaded per batch, and the types of its extra columns."""

    def __init__(self, namespace: Namespace, dataset: Dataset):
        self._spark = namespace.spark
        self._dataset = dataset
        self._versions = VersionedTable(namespace, dataset)
        self._archives = BatchLog(namespace, f"{self._versions.stem}_archives")
        self._types = RunningTotals(namespace, f"{self._versions.stem}_types")

    def begin(self) -> DataFrame:
        """Bootstrap the merge state from an existing full load if needed, and return the archives already loaded."""
        loaded = self._versions.loaded()
        if self._archives.last_batch() < 0 and loaded is not None:
            self._versions.start_from(loaded)
            self._types.add(
                classify_values(_explode_extra_fields(loaded, self._dataset)),
                0,
                column_types,
            )
            self._archives.write(loaded.select(*ARCHIVE_COLUMNS).distinct(), 0)
        return self._taken()

    def merge(self, delivery: Delivery) -> None:
        """Merge a delivery. The archive log is written last, so a failed batch is retried with the same batch ID."""
        dataset = self._dataset
        batch_id = self._archives.last_batch() + 1
        loaded_archives = self._taken()
        new_versions = exclude_archives(delivery.versions(dataset), loaded_archives)
        extra_fields = delivery.further_fields().where(F.col("dataset") == dataset.name)
        run_concurrently(
            self._spark,
            partial(
                self._versions.merge,
                new_versions,
                delivery.ids(dataset),
                batch_id,
                ARCHIVE_LINEAGE_COLUMNS,
            ),
            partial(
                self._types.add, classify_values(extra_fields), batch_id, column_types
            ),
        )
        extra_types = build_table_schemas(self._types.read()).get(dataset.name, {})
        self._versions.publish(
            ARCHIVE_LINEAGE_COLUMNS, extra_column_exprs(dataset, extra_types)
        )
        self._archives.write(
            delivery.accepted.select(*ARCHIVE_COLUMNS).subtract(loaded_archives),
            batch_id,
        )

    def _taken(self) -> DataFrame:
        if self._archives.exists():
            return self._archives.read().select(*ARCHIVE_COLUMNS)
        return self._spark.createDataFrame(
            [], "archive_id long, archive_path string"
        ).limit(0)


def _explode_extra_fields(versions: DataFrame, dataset: Dataset) -> DataFrame:
    return versions.select(
        F.lit(dataset.name).alias("dataset"),
        F.explode("further").alias("name", "value"),
    )


def _upsert_report_rows(
    namespace: Namespace, table_name: str, rows: DataFrame, delivery: Delivery
) -> None:
    """Upsert a delivery's rows into a report table, replacing any existing rows for its archives."""
    if namespace.has(table_name):
        existing_rows = (
            with_archive_path(namespace.table(table_name))
            if table_name == REJECTED_ARCHIVES_TABLE
            else namespace.table(table_name)
        )
        delivered_archives = delivery.records.where(F.isnull("member_no")).select(
            *ARCHIVE_COLUMNS
        )
        rows = rows.union(
            exclude_archives(existing_rows, delivered_archives).select(rows.columns)
        )
    namespace.replace(table_name, rows)
