"""Result type for parsing raw input."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.workspace import materialize


class ParseResult(NamedTuple):
    """Successfully parsed, typed rows, and the rejected raw input to quarantine."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def split(
        cls,
        df: DataFrame,
        is_valid: Column,
        accepted_columns: Sequence[ColumnOrName],
        rejected_columns: Sequence[ColumnOrName],
    ) -> ParseResult:
        """Split rows into accepted and rejected, materializing so a costly parse runs only once."""
        results_df = materialize(
            df.select(
                F.when(is_valid, F.struct(*accepted_columns)).alias("accepted"),
                F.when(is_valid, None)
                .otherwise(F.struct(*rejected_columns))
                .alias("rejected"),
            )
        )
        return cls(
            *(
                results_df.filter(F.isnotnull(field)).select(f"{field}.*")
                for field in cls._fields
            )
        )
