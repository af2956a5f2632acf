"""Parquet streaming sinks that apply each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.files import list_names
from shelfrank.sources.outputs import Output

BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one output per micro-batch. A replayed batch is skipped if already committed."""

    spark: SparkSession
    folder: str
    schema: str

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append one micro-batch idempotently."""
        Output(self.spark, f"{self.folder}/batch-{batch_id:012d}").reuse_or_replace(
            batch_df.write.parquet, str(batch_id)
        )

    def paths(self) -> list[str]:
        """Return the paths of the committed batches."""
        names = list_names(self.spark, self.folder, "batch-")
        versions = (
            Output(self.spark, f"{self.folder}/{name}").current() for name in names
        )
        return [version.path for version in versions if version]

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.schema(self.schema).parquet(*self.paths())


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus subsequent batches.

    ``merge`` reduces its input to one row per key. Each batch writes only its own rows; reads merge the
    changed keys, and the result is periodically compacted into a new snapshot.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame]

    def start_from(self, initial_df: DataFrame) -> None:
        """Write ``initial_df`` as the first snapshot, unless one already exists."""
        if not self._snapshots.current():
            self._snapshots.replace(initial_df.write.parquet, stamp="0")

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert one micro-batch into the table."""
        first_pending_id, pending = self._pending()
        if batch_id < first_pending_id:
            return
        pending.add(batch_id, self.merge(batch_df))
        if batch_id + 1 - first_pending_id >= BATCHES_PER_SNAPSHOT:
            self._snapshots.replace(self.read().write.parquet, stamp=str(batch_id + 1))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot = self._snapshots.current()
        changes = self._pending()[1].read()
        if not snapshot:
            return self.merge(changes)
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot.path)
        changed_keys = changes.select(self.key)
        updated = self.merge(
            snapshot_df.join(changed_keys, self.key, "left_semi").unionByName(changes)
        )
        return updated.unionByName(
            snapshot_df.join(changed_keys, self.key, "left_anti")
        )

    @property
    def _snapshots(self) -> Output:
        return Output(self.spark, f"{self.folder}/snapshot")

    def _pending(self) -> tuple[int, AppendTable]:
        """Return the first uncompacted batch id, stored as the snapshot's stamp, and the table of pending changes."""
        snapshot = self._snapshots.current()
        first_pending_id = int(snapshot.stamp) if snapshot else 0
        return first_pending_id, AppendTable(
            self.spark, f"{self.folder}/changes-from-{first_pending_id}", self.schema
        )
