"""2D geometry functions for points and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column

Point = tuple[ColumnOrName, ColumnOrName]


def to_polar(point: Point) -> tuple[Column, Column]:
    """Convert a point to (radius, angle). The angle is in ``[-pi, pi]`` and is 0 at the origin."""
    x, y = point
    return F.hypot(x, y), F.atan2(y, x)


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two points."""
    return F.hypot(*_displacement(a, b))


def line_distance(point: Point, start: Point, end: Point) -> Column:
    """Return the distance to the infinite line through ``start`` and ``end``; null if equal."""
    line_dx, line_dy = _displacement(start, end)
    point_dx, point_dy = _displacement(start, point)
    return F.try_divide(
        F.abs(line_dx * point_dy - line_dy * point_dx), distance(start, end)
    )


def _displacement(origin: Point, point: Point) -> tuple[Column, Column]:
    return (
        as_column(point[0]) - as_column(origin[0]),
        as_column(point[1]) - as_column(origin[1]),
    )
