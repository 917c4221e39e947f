"""Upsert sink for streaming aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import drop_duplicates
from tablewright.operators.joins import union_rows
from tablewright.sources import filesystem
from tablewright.sources.store import TableStore

_BATCH_ID_COLUMN = "batch_id"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a change log.

    Each micro-batch writes only its changed rows, regardless of table size. These contain updated
    totals rather than increments, so replaying a batch after a restart is idempotent. Every
    ``compact_every`` batches, the changes are compacted into a new snapshot.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    compact_every: int = 20

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        batch_df.write.mode("append").parquet(
            f"{self.root}/changes/{_BATCH_ID_COLUMN}={batch_id}"
        )
        if (batch_id + 1) % self.compact_every == 0:
            TableStore(self.spark, self.root).put(_SNAPSHOT, self._latest_rows())

    def read(self) -> DataFrame:
        """Return the latest row for each key. At least one batch must have been written."""
        return self._latest_rows().drop(_BATCH_ID_COLUMN)

    def _latest_rows(self) -> DataFrame:
        store = TableStore(self.spark, self.root)
        changes_dir = f"{self.root}/changes"
        dfs, snapshot_batch_id = [], -1
        if _SNAPSHOT in store:
            dfs.append(store.get(_SNAPSHOT))
            (snapshot_batch_id,) = (
                dfs[0]
                .agg(F.coalesce(F.max(_BATCH_ID_COLUMN), F.lit(snapshot_batch_id)))
                .first()
            )
        batch_dirs = filesystem.list_names(self.spark, changes_dir)
        uncompacted_paths = [
            f"{changes_dir}/{name}"
            for name in batch_dirs
            if int(name.partition("=")[2]) > snapshot_batch_id
        ]
        if uncompacted_paths:
            dfs.append(
                self.spark.read.option("basePath", changes_dir).parquet(
                    *uncompacted_paths
                )
            )
        if not dfs:
            raise FileNotFoundError(f"no batch has been written to {self.root} yet")
        return drop_duplicates(
            union_rows(dfs), self.keys, [_BATCH_ID_COLUMN], keep="last"
        )
