"""Streaming aggregations over incoming sensor readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import total
from tablewright.functions.numeric import finite_or_null
from tablewright.operators.timeseries import TimeBins, resample
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.copies import deduplicate_stream
from tablewright.streaming.jobs import FileStreamSource, RunningJob, start_job


def keep_sensor_sums(
    spark: SparkSession,
    arrivals: FileStreamSource,
    job_folder: str,
    width: timedelta = timedelta(minutes=5),
) -> RunningJob:
    """Maintain counts and sums per sensor and time bin, deduplicating on ``reading_id``."""
    readings_df = arrivals.read(spark, SCHEMAS["readings"]).select(
        "reading_id", "sensor", "read_at", finite_or_null("reading").alias("reading")
    )
    aggregations = {
        "n_rows": F.count("*"),
        "n_values": F.count("reading"),
        "total": total("reading"),
    }
    deduplicated_df = deduplicate_stream(readings_df, "reading_id")
    sums_df = resample(
        deduplicated_df,
        "read_at",
        TimeBins(width),
        aggregations,
        ["sensor"],
        keep_empty=False,
    )
    keys = ["sensor", "bin_start"]
    return start_job(arrivals, sums_df.select(*keys, *aggregations), keys, job_folder)
