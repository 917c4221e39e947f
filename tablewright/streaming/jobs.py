"""File source, trigger and sink setup shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.session import STATE_DEFAULTS, default_settings
from tablewright.sources.outputs import QUARANTINE
from tablewright.streaming.upserts import UpsertTable


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files, with its rate limit and trigger interval.

    With an ``interval`` such as ``"1 minute"``, the job keeps polling the directory. Without one,
    it processes the available files and stops.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the incoming files as a streaming DataFrame."""
        reader = spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


@dataclass(frozen=True)
class RunningJob:
    """The streaming queries of a running job and the table they update."""

    queries: Sequence[StreamingQuery]
    table: UpsertTable

    def finish(self) -> DataFrame:
        """Wait for the job to terminate and return its table. Stop all queries if one fails."""
        active_queries = list(self.queries)
        try:
            # Poll with a timeout, since blocking on one query would hide the failure of another.
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same directories resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def start_job(
    source: FileStreamSource,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    job_folder: str,
    rejected_df: DataFrame | None = None,
) -> RunningJob:
    """Upsert a streaming aggregate into ``<job_folder>/table``, and quarantine rejected rows.

    Aggregation state is stored on disk unless the session configures its own state store.
    """

    def build_writer(df: DataFrame, sink_name: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{job_folder}/progress/{sink_name}"
        )
        if source.interval:
            return writer.trigger(processingTime=source.interval)
        return writer.trigger(availableNow=True)

    table = UpsertTable(aggregated_df.sparkSession, f"{job_folder}/table", keys)
    # A query copies the session config when it starts.
    with default_settings(aggregated_df.sparkSession, STATE_DEFAULTS):
        queries = [
            build_writer(aggregated_df, "table")
            .outputMode("update")
            .foreachBatch(table.upsert)
            .start()
        ]
    if rejected_df is not None:
        queries.append(
            build_writer(rejected_df, QUARANTINE).start(
                f"{job_folder}/{QUARANTINE}", "parquet"
            )
        )
    return RunningJob(queries, table)
