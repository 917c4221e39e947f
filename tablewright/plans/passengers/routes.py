"""Passenger round-trip routes, stored as arrays of port codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.vectors import (
    has_multiple_values,
    is_integral_with_sum,
    overlaps_all,
)
from tablewright.operators.vector_tables import ring_edges
from tablewright.plans.passengers.exploration import KEY, load_passengers

HUB_SETS = [(0, 1), (1, 2)]


def select_routes(
    passengers: DataFrame,
    port_sets: Sequence[Sequence[int]],
    code_sum: int | None = None,
) -> DataFrame:
    """Return routes that include a port from every set and have at least two distinct ports.

    If ``code_sum`` is given, the port codes must also be integers that sum to it.
    """
    routes = passengers.select(KEY, F.array_compact("route_ports").alias("ports"))
    condition = overlaps_all("ports", port_sets) & has_multiple_values("ports")
    if code_sum is not None:
        condition &= is_integral_with_sum("ports", code_sum)
    return routes.filter(condition).withColumn(
        "n_distinct", F.size(F.array_distinct("ports"))
    )


def route_row_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that connect both sets of hub ports."""
    return select_routes(load_passengers(spark, data_dir), HUB_SETS)


def route_distinct_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the route legs between each pair of ports, ignoring direction."""
    legs = ring_edges(load_passengers(spark, data_dir), "route_ports")
    return legs.toDF("port_a", "port_b", "n_legs")
