"""Output directory for the tables written by a single job run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import run_concurrently
from tablewright.sources import filesystem
from tablewright.sources.parsed import ParseResult
from tablewright.workspace import make_unique_path

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
_MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class OutputFolder:
    """Writes each table as a Parquet directory under ``root``, never overwriting existing ones."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> OutputFolder:
        """Return an output folder with a unique path under the session's shared directory."""
        return cls(make_unique_path(spark, job_name))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        spark, path = df.sparkSession, self.path(name)
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"{path} is already there; give each run a new output folder"
            )
        df.write.parquet(path)
        logger.info("wrote %s", path)
        return spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        spark = next(iter(tables.values())).sparkSession
        write_tasks = {
            name: partial(self.write, name, df) for name, df in tables.items()
        }
        return run_concurrently(spark, write_tasks)

    def write_parsed(self, name: str, parse_result: ParseResult) -> DataFrame:
        """Write accepted rows to ``name`` and rejected input to the quarantine table."""
        return self.write_all(
            {name: parse_result.accepted, QUARANTINE: parse_result.rejected}
        )[name]

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small summary table and log its first rows."""
        stored_df = self.write(name, df)
        if logger.isEnabledFor(logging.INFO):
            for row in stored_df.take(_MAX_LOGGED_ROWS):
                logger.info("%s: %s", name, row.asDict())
        return stored_df
