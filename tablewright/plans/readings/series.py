"""Per-sensor time series in local time. The data may be heavily skewed toward one sensor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import format_timestamp_ntz
from tablewright.operators.asof import join_asof
from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.series import Series, SeriesColumns, with_series_columns
from tablewright.operators.timeseries import (
    TimeBins,
    resample,
    resample_ohlc,
    time_range,
)
from tablewright.plans.readings.measures import KEY, load_readings

SENSOR_KEY = ["sensor"]
FIVE_MINUTES = timedelta(minutes=5)
SNAPSHOT_STEP = timedelta(hours=1, minutes=30)


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings that have a sensor and a timestamp, replacing non-finite values with null."""
    readings = load_readings(spark, data_dir, "sensor", "read_at", "reading")
    return mask_non_finite(drop_null_keys(readings, ["sensor", "read_at"]))


def resample_sums(readings: DataFrame, bins: TimeBins) -> DataFrame:
    """Count and sum each sensor's values per time bin, filling empty bins with zeros."""
    aggregations = {"n_values": F.count("reading"), "total": F.sum("reading")}
    return resample(readings, "read_at", bins, aggregations, SENSOR_KEY).fillna(
        0, list(aggregations)
    )


def readings_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls per sensor, both without a limit and with a limit of two rows per gap."""

    def build_fill_columns(series: Series) -> dict[str, Column]:
        return {
            "filled": series.fill_forward("reading"),
            "filled_limit2": series.fill_forward("reading", limit=2),
        }

    return _apply_sensor_windows(load_series(spark, data_dir), build_fill_columns)


def readings_running_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's running total, lag, lead, difference and forward-looking window."""

    def build_window_columns(series: Series) -> dict[str, Column]:
        return {
            "running_sum": series.cumulative_sum("reading"),
            "lag2": series.shift("reading", 2),
            "lead2": series.shift("reading", -2),
            "step_change": series.difference("reading"),
            "next3": series.upcoming("reading", 3),
        }

    return _apply_sensor_windows(load_series(spark, data_dir), build_window_columns)


def readings_resample_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum readings in right-closed five-minute bins, labelled one second before the bin end."""
    bins = TimeBins(
        FIVE_MINUTES, closed="right", label="right", shift=timedelta(seconds=-1)
    )
    return resample_sums(load_series(spark, data_dir), bins).drop("bin_start")


def readings_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings into five-minute OHLC (open, high, low, close) bars."""
    readings = load_series(spark, data_dir)
    bars = resample_ohlc(
        readings, "read_at", TimeBins(FIVE_MINUTES), "reading", KEY, SENSOR_KEY
    )
    return bars.drop("bin_end", "bin_label")


def readings_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each sensor's last known value every 90 minutes from midnight of its first day.

    ``value_at`` is the timestamp of that value; both are null before the sensor's first value.
    """
    readings = load_series(spark, data_dir)
    time_bounds = readings.groupBy(*SENSOR_KEY).agg(
        F.min("read_at").cast("date").cast("timestamp_ntz").alias("first"),
        F.max("read_at").alias("last"),
    )
    snapshot_times = time_range(
        time_bounds, "first", "last", SNAPSHOT_STEP, "read_at"
    ).drop("first", "last")
    non_null_readings = readings.filter(F.isnotnull("reading"))
    return join_asof(
        snapshot_times, non_null_readings, "read_at", KEY, SENSOR_KEY
    ).select(
        "sensor",
        F.col("read_at").alias("snapshot_at"),
        format_timestamp_ntz("read_at", "yyyy-MM-dd HH:mm").alias("snapshot_name"),
        F.col("asof_read_at").alias("value_at"),
        F.col("asof_reading").alias("value"),
    )


def _apply_sensor_windows(
    readings: DataFrame, build_columns: SeriesColumns
) -> DataFrame:
    return with_series_columns(
        readings, SENSOR_KEY, ["read_at", KEY], build_columns
    ).drop("read_at", "reading")
