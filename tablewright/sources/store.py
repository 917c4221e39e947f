"""Versioned table storage with atomic overwrites."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.columns import quoted
from tablewright.sources import filesystem

_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class TableStore:
    """Versioned Parquet tables under ``root``. Each ``put`` writes a new numbered version.

    The schema file is written last and acts as the commit marker. An interrupted job therefore
    leaves the table unchanged, and a table can be overwritten with data derived from itself. The
    directory's owner is responsible for expiring old versions. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def __contains__(self, name: str) -> bool:
        return self._current(name) is not None

    def put(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace the named table and return the stored data.

        Later filters on the ``partition_by`` columns benefit from partition pruning.
        """
        version_dir = self._folder(name, max(self._versions(name), default=0) + 1)
        # Rebalancing writes few files per partition while still splitting oversized partitions.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(version_dir)
        filesystem.write_marker(
            self.spark, f"{version_dir}/{_SCHEMA_FILE}", df.schema.json()
        )
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        """Read the latest committed version with its original types and column order."""
        version_dir = self._current(name)
        if version_dir is None:
            raise KeyError(f"no table {name!r} in {self.root}")
        schema_json = filesystem.read_marker(
            self.spark, f"{version_dir}/{_SCHEMA_FILE}"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        return (
            self.spark.read.schema(schema)
            .parquet(version_dir)
            .select(*map(quoted, schema.names))
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{version:08d}"

    def _versions(self, name: str) -> list[int]:
        entries = filesystem.list_names(self.spark, f"{self.root}/{name}")
        return [int(entry) for entry in entries if entry.isdigit()]

    def _current(self, name: str) -> str | None:
        for version in sorted(self._versions(name), reverse=True):
            version_dir = self._folder(name, version)
            if filesystem.exists(self.spark, f"{version_dir}/{_SCHEMA_FILE}"):
                return version_dir
        return None
