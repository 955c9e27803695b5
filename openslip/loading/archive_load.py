"""Full load of ZIP archives into the current and history tables of both datasets."""

import logging
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openslip.datasets import ARCHIVE_LINEAGE_COLUMNS, DATASETS, Dataset
from openslip.errors import DeliveryError
from openslip.loading.delivery import (
    DATE_FORMATS_TABLE,
    REJECTED_ARCHIVES_TABLE,
    extra_column_exprs,
    unpacked,
)
from openslip.operators.frames import fingerprint
from openslip.operators.skew import HotKeys, find_hot_keys
from openslip.operators.versions import rank_versions
from openslip.session import run_concurrently
from openslip.settings import get_bool_setting, get_required_setting, get_setting
from openslip.sinks.database import Database
from openslip.sinks.namespace import Namespace
from openslip.sinks.store import TableStore
from openslip.sources.archives import read_archives
from openslip.sources.inference import infer_columns
from openslip.workspace import make_unique_name

PROGRESS_TABLE = "load_progress"

_log = logging.getLogger(__name__)


class LoadProgress:
    """Checkpoint of a load's completed datasets, stored in a single-row table alongside the event tables.

    A load is identified by its id and its ``manifest``, a digest of its inputs.
    """

    def __init__(self, store: TableStore, load_id: str, manifest: str):
        self._store = store
        self._load = {"load_id": load_id, "manifest": manifest}
        self._lock = threading.Lock()
        checkpoint = (
            store.table(PROGRESS_TABLE).first() if store.has(PROGRESS_TABLE) else None
        )
        is_resumed = (
            checkpoint is not None and self._load.items() <= checkpoint.asDict().items()
        )
        self._follows_another = checkpoint is not None and not is_resumed
        self.finished = set(checkpoint.finished.split()) if is_resumed else set()

    @property
    def complete(self) -> bool:
        """Whether this load has written all four tables."""
        return all(dataset.name in self.finished for dataset in DATASETS)

    def begin(self) -> None:
        """Invalidate the previous load's checkpoint before any of its tables is replaced."""
        if self._follows_another:
            self._save()

    def finish(self, dataset: Dataset) -> None:
        """Record that both tables of a dataset have been written."""
        with self._lock:
            self.finished.add(dataset.name)
            self._save()

    def _save(self) -> None:
        state = self._load | {
            "finished": " ".join(sorted(self.finished)),
            "complete": self.complete,
        }
        one_row = self._store.spark.range(0, 1, numPartitions=1)
        self._store.replace(
            PROGRESS_TABLE,
            one_row.select([F.lit(value).alias(name) for name, value in state.items()]),
        )


def load_archives(
    archives: DataFrame,
    store: TableStore,
    datasets: Sequence[Dataset] = DATASETS,
    load_id: str | None = None,
    guess_dates: bool | None = None,
    allow_empty: bool = False,
) -> LoadProgress:
    """Overwrite the datasets' current and history tables with the records of all valid archives.

    All archives are validated before any event table is modified, and rejected ones are listed in
    ``refused_archives``. Keys remain strings. Extra CSV columns are preserved with inferred types.
    If no archive is valid, no event table is overwritten unless ``allow_empty`` is set.

    Rerunning with the same ``load_id`` skips completed datasets. If archives have been added or removed since,
    the load restarts from scratch so that all four tables come from the same delivery.

    With ``guess_dates`` (default: the ``guessDates`` setting), each archive member's date format is inferred and
    recorded in ``member_date_formats``. If a date is still invalid, only that record is routed
    to the dataset's reject table.
    """
    guess_dates = (
        get_bool_setting(store.spark, "guessDates")
        if guess_dates is None
        else guess_dates
    )
    metadata_df = archives.select(
        [
            name
            for name in ("archive_id", "path", "size_bytes")
            if name in archives.columns
        ]
    )
    manifest = f"{fingerprint(metadata_df)} {guess_dates=}" if load_id else ""
    progress = LoadProgress(store, load_id or make_unique_name("load"), manifest)
    pending = [dataset for dataset in datasets if dataset.name not in progress.finished]
    if not pending:
        return progress

    def load_dataset(dataset: Dataset, hot_keys: HotKeys) -> None:
        ranked = rank_versions(
            delivery.versions(dataset),
            ARCHIVE_LINEAGE_COLUMNS,
            hot_keys,
            delivery.scratch,
        )
        store.replace_versions(
            dataset,
            ranked,
            extra_column_exprs(dataset, extra_column_types.get(dataset.name, {})),
        )
        if guess_dates or store.has(dataset.rejects_name):
            store.replace(dataset.rejects_name, delivery.rejects(dataset))
        progress.finish(dataset)
        _log.info("Replaced %s and %s.", dataset.name, dataset.history_name)

    with unpacked(archives, pending, guess_dates) as delivery:
        _, extra_column_types, *hot_ids = run_concurrently(
            store.spark,
            partial(store.replace, REJECTED_ARCHIVES_TABLE, delivery.refused),
            partial(infer_columns, delivery.further_fields()),
            *[
                partial(find_hot_keys, delivery.ids(dataset), ["id"])
                for dataset in pending
            ],
        )
        if not (extra_column_types or allow_empty):
            raise DeliveryError(
                f"No archive can be loaded, so nothing was replaced. See the table {REJECTED_ARCHIVES_TABLE}."
            )
        progress.begin()
        if guess_dates:
            store.replace(DATE_FORMATS_TABLE, delivery.date_formats())
        run_concurrently(
            store.spark,
            *[
                partial(load_dataset, *args)
                for args in zip(pending, hot_ids, strict=True)
            ],
        )
    return progress


def load_from_location(
    spark: SparkSession,
    location: str | None = None,
    store: TableStore | None = None,
    load_id: str | None = None,
) -> TableStore:
    """Load the archives at a path or object-store URI and return the target store.

    ``location`` and ``store`` default to the settings. Storage access uses the cluster's credentials.
    """
    archives = read_archives(spark, location or get_required_setting(spark, "location"))
    store = store or get_configured_store(spark)
    load_archives(archives, store, load_id=load_id)
    return store


def get_configured_store(
    spark: SparkSession, namespace: str | None = None
) -> TableStore:
    """Return the store for ``namespace`` (default: the ``namespace`` setting), using JDBC if ``jdbc.url`` is set."""
    if get_setting(spark, "jdbc.url"):
        return Database.from_settings(
            spark, schema=namespace or get_setting(spark, "namespace")
        )
    return Namespace(spark, namespace or get_required_setting(spark, "namespace"))
