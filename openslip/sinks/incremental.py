"""Incrementally updated catalog tables with exactly-once batch semantics.

Each batch reads only the partitions of earlier batches and writes one partition, which is registered in
the catalog only once it is complete. This makes retries idempotent: a batch rerun after a crash sees the
same input and overwrites its own output.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.errors import BatchUnavailableError, PublishError, SettingsError
from openslip.functions.columns import sql_string_literal
from openslip.operators.frames import union_by_name
from openslip.operators.key_ranges import filter_by_key_ranges
from openslip.session import get_task_count
from openslip.settings import PREFIX, get_int_setting
from openslip.sinks.namespace import Namespace
from openslip.sinks.partitioned import PartitionedTable
from openslip.sinks.store import validate_identifier
from openslip.workspace import make_unique_name

DEFAULT_SNAPSHOT_EVERY = 32

# A struct of the key columns. Unlike the columns it is never null, so plain equi-joins can use the buckets.
_KEY = "_key"
# Table property that records the batch range covered by the latest compaction.
_COMPACTED_PROPERTY = f"{PREFIX}folded"

CombineFn = Callable[[DataFrame], DataFrame]


class BatchLog(PartitionedTable):
    """An append-only table partitioned by ``batch_id``. The first batch determines its schema."""

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace, name, "batch_id", "bigint")

    def last_batch(self) -> int:
        """Return the highest batch id written, or -1 if there is none."""
        return max(map(int, self.partitions()), default=-1)

    def require(self, batch_id: int) -> None:
        """Raise if the batch is missing, as it would otherwise be mistaken for an empty batch."""
        if str(batch_id) not in self.partitions():
            raise BatchUnavailableError(
                f"{self.identifier} does not hold batch {batch_id}."
            )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch."""
        self.require(batch_id)
        return self.read().where(F.col("batch_id") == batch_id).drop("batch_id")

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches before ``batch_id``."""
        return self.read().where(F.col("batch_id") < batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, replacing the output of any previous attempt."""
        last_batch = self.last_batch()
        if last_batch > batch_id:
            raise PublishError(
                f"{self.identifier} is ahead of batch {batch_id}. Was the job's checkpoint lost?"
            )
        folder = self.namespace.new_folder(self.name)
        self._write_files(df, folder)
        if last_batch < 0:
            self.create(df)
        partition = self._partition(str(batch_id))
        alter_clause = (
            f"{partition} SET" if last_batch == batch_id else f"ADD {partition}"
        )
        self._alter(f"{alter_clause} LOCATION {sql_string_literal(folder)}")

    def forget_before(self, batch_id: int) -> None:
        """Drop the partitions of all batches before ``batch_id``."""
        if batch_id > 0:
            self.drop(
                [
                    partition
                    for partition in self.partitions()
                    if int(partition) < batch_id
                ]
            )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)


class KeyedLog(BatchLog):
    """A batch log that is bucketed by ``keys`` and sorted by them within each file.

    A lookup shuffles only the incoming batch, regardless of its size, and never the log. Range filters on
    the first key column limit the Parquet pages read.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        keys: Sequence[str],
        defaults: Mapping[str, int] | None = None,
    ):
        super().__init__(namespace, name)
        self.keys = [validate_identifier(key) for key in keys]
        self._defaults = {
            "buckets": get_task_count(namespace.spark),
            **(defaults or {}),
        }

    @cached_property
    def settings(self) -> dict[str, int]:
        """The table's layout settings, fixed at creation and persisted as table properties."""
        spark = self.namespace.spark
        if not self.exists():
            return {
                name: get_int_setting(spark, name, default)
                for name, default in self._defaults.items()
            }
        properties = self._properties()
        return {name: int(properties[PREFIX + name]) for name in self._defaults}

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return self.settings["buckets"]

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Add the key struct and repartition to one task per bucket, as ``write`` and ``create`` require."""
        return df.withColumn(_KEY, F.struct(*self.keys)).repartition(self.buckets, _KEY)

    def earlier_rows(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from earlier batches whose keys match an incoming row, using null-safe equality."""
        partition_sizes = (
            self.size_of(partition)
            for partition in self.partitions()
            if int(partition) < batch_id
        )
        candidates_df = filter_by_key_ranges(
            self.before(batch_id), incoming_df, self.keys[0], partition_sizes
        )
        return candidates_df.join(self._distinct_keys(incoming_df), _KEY, "semi")

    def note_folded(self, first: int, batch_id: int) -> None:
        """Record that the earlier batches starting at ``first`` were compacted into ``batch_id``."""
        self._alter(
            f"SET TBLPROPERTIES ('{_COMPACTED_PROPERTY}' = '{first} {batch_id}')"
        )

    def forget_folded(self) -> None:
        """Drop the partitions superseded by the latest compaction."""
        compacted_ids = range(
            *map(int, self._properties().get(_COMPACTED_PROPERTY, "0 0").split())
        )
        self.drop(
            [
                partition
                for partition in self.partitions()
                if int(partition) in compacted_ids
            ]
        )

    def append_new_keys(self, incoming_df: DataFrame, batch_id: int) -> None:
        """Append incoming keys that are not yet in the log. The log must contain only key columns."""
        keys_df = self._distinct_keys(incoming_df)
        new_keys_df = (
            keys_df.join(self.earlier_rows(incoming_df, batch_id), _KEY, "anti")
            if batch_id
            else keys_df
        )
        self.write(self.in_buckets(new_keys_df.select(f"{_KEY}.*")), batch_id)

    def _properties(self) -> dict[str, str]:
        return dict(
            self.namespace.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )

    def _distinct_keys(self, df: DataFrame) -> DataFrame:
        return (
            df.select(F.struct(*self.keys).alias(_KEY))
            .distinct()
            .repartition(self.buckets, _KEY)
        )

    def _layout(self) -> str:
        properties = ", ".join(
            f"'{PREFIX}{name}' = '{value}'" for name, value in self.settings.items()
        )
        return f"{super()._layout()} CLUSTERED BY ({_KEY}) INTO {self.buckets} BUCKETS TBLPROPERTIES ({properties})"

    def _write_files(self, df: DataFrame, folder: str) -> None:
        # Spark supports bucketed writes only to tables. The staging table is external, so dropping it keeps the files.
        staging = self.namespace.identifier(make_unique_name("staging"))
        df.write.bucketBy(self.buckets, _KEY).sortBy(*self.keys).saveAsTable(
            staging, format="parquet", path=folder
        )
        self.namespace.spark.sql(f"DROP TABLE {staging}")


class UpsertTable:
    """A merge-on-read table with upserts by key, exposed as the view ``name`` over the log ``<name>_changes``.

    Batch ids are consecutive from 0, and each batch writes only its own keys. Every ``snapshotEvery``-th
    batch also compacts the recent batches, plus any older batch no larger than all later ones combined.
    This skips large, old partitions and limits write amplification to a few rewrites per row.
    """

    def __init__(self, namespace: Namespace, name: str, keys: Sequence[str]):
        self.namespace = namespace
        self.name = name
        self.changes = KeyedLog(
            namespace,
            f"{name}_changes",
            keys,
            {"snapshotEvery": DEFAULT_SNAPSHOT_EVERY},
        )
        self._snapshot_every = self.changes.settings["snapshotEvery"]
        self._age = f"rank() OVER (PARTITION BY {', '.join(self.changes.keys)}, {_KEY} ORDER BY batch_id DESC)"
        if namespace.has(name) and not self.changes.exists():
            raise SettingsError(
                f"{namespace.name}.{name} belongs to another job and cannot take upserts. Use another namespace."
            )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.namespace.table(self.name)

    def as_of(self, batch_id: int) -> DataFrame:
        """Return the table as of a recent batch. ``changed_in`` is the batch that last upserted each row."""
        self.changes.require(batch_id)
        return self.namespace.spark.sql(
            self._contents(self._oldest(), f"batch_id <= {batch_id:d}")
        ).drop(_KEY)

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a recent batch."""
        return (
            self.changes.batch(batch_id)
            .where(F.col("changed_in") == batch_id)
            .drop(_KEY, "changed_in")
        )

    def stored_for(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest rows stored before ``batch_id`` for the incoming keys.

        For batch 0, the result is empty and has only the key columns.
        """
        if batch_id == 0:
            return incoming_df.select(self.changes.keys).limit(0)
        stored_df = self.changes.earlier_rows(incoming_df, batch_id)
        if batch_id > 1:
            stored_df = stored_df.withColumn("_age", F.expr(self._age)).where(
                "_age = 1"
            )
        return stored_df.drop("_age", _KEY, "changed_in", "batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, replacing all stored rows that have the same keys."""
        df = self.changes.in_buckets(
            df.withColumn("changed_in", F.lit(batch_id).cast("long"))
        )
        # Retain compacted batches until the batch that compacted them can no longer be retried.
        if self._folds(batch_id - 1):
            self.changes.forget_folded()
        if self._folds(batch_id):
            first_batch_id = self._first_to_fold(batch_id)
            stored_df = self.namespace.spark.sql(
                self._contents(first_batch_id, f"batch_id < {batch_id:d}")
            )
            self.changes.write(
                df.unionByName(stored_df.join(df, _KEY, "anti")), batch_id
            )
            self.changes.note_folded(first_batch_id, batch_id)
        else:
            self.changes.write(df, batch_id)
        if self._folds(batch_id - 1) or not self.namespace.has(self.name):
            contents_sql = self._contents(self._oldest())
            self.namespace.show(
                self.name, f"SELECT * EXCEPT ({_KEY}, changed_in) FROM ({contents_sql})"
            )

    def merge(
        self,
        incoming_df: DataFrame,
        batch_id: int,
        combine: CombineFn,
        keys: DataFrame | None = None,
    ) -> None:
        """Merge incoming rows into the table. ``combine`` derives each key's new rows from stored and incoming ones.

        ``incoming_df`` is read twice unless ``keys``, a cheaper DataFrame containing all its keys, is given.
        """
        stored_df = self.stored_for(incoming_df if keys is None else keys, batch_id)
        self.upsert(combine(union_by_name(incoming_df, stored_df)), batch_id)

    def _oldest(self) -> int:
        return min(map(int, self.changes.partitions()))

    def _folds(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self._snapshot_every == 0

    def _first_to_fold(self, batch_id: int) -> int:
        sizes = dict(
            self.changes.before(batch_id).groupBy("batch_id").count().collect()
        )
        compactable_ids = (
            old
            for old in sizes
            if sizes[old] <= sum(size for new, size in sizes.items() if new > old)
        )
        return min(batch_id - 1, batch_id - self._snapshot_every + 1, *compactable_ids)

    def _contents(self, snapshot_id: int, predicate: str = "true") -> str:
        """Build the SQL that applies later changes to a snapshot, bucket by bucket."""
        changes_clause = f"FROM {self.changes.identifier} WHERE batch_id > {snapshot_id} AND {predicate}"
        return f"""
            SELECT * EXCEPT (batch_id)
            FROM {self.changes.identifier} ANTI JOIN (SELECT {_KEY} AS _changed {changes_clause}) ON {_KEY} = _changed
            WHERE batch_id = {snapshot_id}
            UNION ALL
            SELECT * EXCEPT (batch_id, _age) FROM (SELECT *, {self._age} AS _age {changes_clause}) WHERE _age = 1"""


class RunningTotals:
    """Aggregates small enough to rewrite on every batch, exposed as the view ``name`` over ``<name>_snapshots``.

    Batch ids are consecutive from 0.
    """

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.name = name
        self._snapshots = BatchLog(namespace, f"{name}_snapshots")

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.namespace.table(self.name)

    def as_of(self, batch_id: int) -> DataFrame:
        """Return the totals as of ``batch_id``. Only the latest two batches are retained."""
        return self._snapshots.batch(batch_id)

    def add(self, incoming_df: DataFrame, batch_id: int, combine: CombineFn) -> None:
        """Merge incoming rows into the totals. ``combine`` derives the new totals from stored and incoming rows."""
        df = (
            union_by_name(incoming_df, self.as_of(batch_id - 1))
            if batch_id
            else incoming_df
        )
        self._snapshots.write(combine(df), batch_id)
        latest_sql = f"SELECT * EXCEPT (batch_id) FROM {self._snapshots.identifier} WHERE batch_id = {batch_id:d}"
        self.namespace.show(self.name, latest_sql)
        self._snapshots.forget_before(batch_id - 1)
