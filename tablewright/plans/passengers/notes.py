"""Extract dates and travel periods from free-text booking notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.date_parsing import extract_timestamp
from tablewright.functions.periods import MONTH, QUARTER, YEAR, Frequency
from tablewright.operators.grouping import with_group_aggregates
from tablewright.sources.tables import load_table

KEY = "note_id"
PERIOD_KINDS = {"year": YEAR, "quarter": QUARTER, "month": MONTH}


def booking_note_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first valid date from each note, parsed both month-first and day-first."""
    return load_table(spark, data_dir, "booking_notes").select(
        KEY,
        extract_timestamp("note_text").alias("noted_at"),
        extract_timestamp("note_text", day_first=True).alias("noted_at_day_first"),
    )


def booking_period_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each requested year, quarter or month, with its bounds and offset from the earliest.

    Only the years 1000 to 2999 are accepted; any other text yields nulls.
    """

    def build_period_struct(kind: str, frequency: Frequency) -> Column:
        period = F.col(kind)
        attributes = F.struct(
            F.lit(kind).alias("period_kind"),
            frequency.name(period).alias("period_name"),
            MONTH.name(frequency.convert(period, MONTH, end=False)).alias(
                "first_month"
            ),
            MONTH.name(frequency.convert(period, MONTH)).alias("last_month"),
            frequency.first_day(period).alias("first_day"),
            frequency.last_day(period).alias("last_day"),
            frequency.name(period + 5).alias("plus5_name"),
            (period - F.col(f"earliest_{kind}")).alias("periods_since"),
        )
        return F.when(period.isNotNull(), attributes)

    text = F.trim("period_text")
    candidate_text = F.when(text.rlike(r"\A[12]"), text)
    notes = load_table(spark, data_dir, "booking_notes")
    periods = (
        frequency.parse(candidate_text).alias(kind)
        for kind, frequency in PERIOD_KINDS.items()
    )
    earliest = {f"earliest_{kind}": F.min(kind) for kind in PERIOD_KINDS}
    attributes = evaluate_once(
        F.coalesce(*(build_period_struct(*entry) for entry in PERIOD_KINDS.items()))
    )
    parsed = with_group_aggregates(notes.select(KEY, *periods), [], earliest)
    return parsed.withColumn("facts", attributes).select(KEY, "facts.*")
