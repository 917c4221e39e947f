"""Row-level cleaning, metrics and time zone conversion for sensor readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import numeric, rowwise, zones
from tablewright.functions.lookups import replace_values
from tablewright.operators.cleaning import cap_outliers, mask_nan, mask_non_finite
from tablewright.sources.tables import load_table

KEY = "reading_id"
DEVIATION_COLUMNS = ["dev_x", "dev_y", "dev_z"]
# Sentinel values that sensors send in place of a deviation, mapped to their replacements.
SENTINELS = {-999: None, -1000: 0}
OUTLIER_LIMIT = 3
HEAD_OFFICE_ZONE = "Europe/Berlin"


def load_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the reading id and the given columns, deduplicating redelivered readings."""
    return load_table(spark, data_dir, "readings").select(KEY, *columns).distinct()


def decode_sentinels(readings: DataFrame) -> DataFrame:
    """Replace sentinel values in the deviation columns according to ``SENTINELS``."""
    return readings.withColumns(
        {name: replace_values(name, SENTINELS) for name in DEVIATION_COLUMNS}
    )


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep readings with at least two non-null deviations, then flag and cap outliers."""
    readings = mask_nan(
        decode_sentinels(load_readings(spark, data_dir, *DEVIATION_COLUMNS))
    )
    flagged = readings.dropna(thresh=2, subset=DEVIATION_COLUMNS).select(
        KEY,
        (rowwise.row_count(*DEVIATION_COLUMNS) == len(DEVIATION_COLUMNS)).alias(
            "is_complete"
        ),
        rowwise.any_beyond(*DEVIATION_COLUMNS, limit=OUTLIER_LIMIT).alias("is_outlier"),
        *DEVIATION_COLUMNS,
    )
    return cap_outliers(flagged, DEVIATION_COLUMNS, OUTLIER_LIMIT)


def readings_row_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics and rounded values of the deviations, and unpack status bits."""
    readings = load_readings(spark, data_dir, *DEVIATION_COLUMNS, "flag_bits")
    return mask_non_finite(decode_sentinels(readings)).select(
        KEY,
        rowwise.row_count(*DEVIATION_COLUMNS).alias("dev_count"),
        rowwise.row_sum("dev_x", "dev_y").alias("plane_sum"),
        rowwise.row_sum(*DEVIATION_COLUMNS).alias("dev_sum"),
        rowwise.row_mean(*DEVIATION_COLUMNS, skip_nulls=False).alias("dev_mean"),
        rowwise.row_range(*DEVIATION_COLUMNS).alias("dev_range"),
        numeric.bell("dev_x", "dev_y").alias("bell"),
        numeric.round_down("dev_x").alias("x_floor"),
        numeric.round_toward_zero("dev_x").alias("x_trunc"),
        numeric.round_away_from_zero("dev_x").alias("x_away"),
        numeric.bits("flag_bits").alias("bits"),
    )


def readings_zone_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's local time to UTC so sensors can be compared across time zones.

    ``time_kind`` flags nonexistent or ambiguous local times (DST transitions) and unknown zones.
    """
    readings = load_readings(spark, data_dir, "read_at", "tz_name")
    utc_readings = readings.withColumn(
        "zone", zones.valid_zone_or_null("tz_name")
    ).withColumn("utc_at", zones.to_utc("read_at", "zone"))
    return utc_readings.select(
        KEY,
        zones.classify_local_time("read_at", "zone").alias("time_kind"),
        "utc_at",
        zones.from_utc("utc_at", F.lit(HEAD_OFFICE_ZONE)).alias("berlin_at"),
        zones.add_elapsed("read_at", "zone", timedelta(hours=2)).alias("local_plus_2h"),
    )
