"""Align readings from all time zones on a single UTC timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import zones
from tablewright.functions.numeric import is_finite
from tablewright.operators.skew import join_per_key_values
from tablewright.operators.timeseries import TimeBins, resample, time_range
from tablewright.plans.readings.measures import KEY
from tablewright.plans.readings.series import FIVE_MINUTES
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table
from tablewright.workspace import materialize

LONDON = "Europe/London"


def run_utc_timeline(readings: DataFrame, output: OutputFolder) -> DataFrame:
    """Write each time zone's five-minute sums on one gapless UTC timeline.

    Every zone gets a row for each bin between the global first and last bin. ``all_zones`` sums
    the non-null totals in a bin, while ``plus_london`` is null if either operand is null.
    """
    finite_readings = readings.filter(is_finite("reading")).select(
        KEY, "read_at", "tz_name", "reading"
    )
    utc_timestamp = zones.to_utc("read_at", zones.valid_zone_or_null("tz_name"))
    utc_readings = finite_readings.distinct().withColumn("utc_at", utc_timestamp)
    aggregations = {"n_values": F.count("*"), "total": F.sum("reading")}
    binned = resample(
        utc_readings,
        "utc_at",
        TimeBins(FIVE_MINUTES),
        aggregations,
        ["tz_name"],
        keep_empty=False,
    )
    sums = materialize(
        binned.select("tz_name", F.col("bin_start").alias("utc_start"), *aggregations)
    )

    global_bounds = sums.agg(
        F.min("utc_start").alias("first"), F.max("utc_start").alias("last")
    )
    zone_bounds = materialize(
        join_per_key_values(sums.select("tz_name").distinct(), global_bounds, [])
    )
    timeline = time_range(zone_bounds, "first", "last", FIVE_MINUTES, "utc_start")
    # Window partitions stay small: one row per time zone, so a few hundred rows at most.
    bin_window = Window.partitionBy("utc_start")
    london_total = F.max(F.when(F.col("tz_name") == LONDON, F.col("total"))).over(
        bin_window
    )
    aligned = timeline.join(sums, ["tz_name", "utc_start"], "left").select(
        "tz_name",
        "utc_start",
        F.zeroifnull("n_values").alias("n_values"),
        "total",
        F.sum("total").over(bin_window).alias("all_zones"),
        (F.col("total") + london_total).alias("plus_london"),
    )
    return output.write("utc_timeline", aligned)


def readings_utc_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute sums per time zone, aligned in UTC so they can be added across zones."""
    readings = load_table(spark, data_dir, "readings")
    return run_utc_timeline(readings, OutputFolder.fresh(spark, "utc_timeline"))
