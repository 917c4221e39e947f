"""Track distances, angles and resampling. Points without finite coordinates are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.draws import uniform
from tablewright.functions.geometry import to_polar
from tablewright.functions.numeric import interpolate, is_finite
from tablewright.operators.expand import expand_linspace
from tablewright.operators.paths import (
    pairwise_distances,
    resample_paths,
    with_chord_distance,
)
from tablewright.plans import SEED
from tablewright.sources.tables import load_table

TRACK_KEY = ["track_id"]
POINT_ORDER = ["step_no", "point_id"]
POSITION_COLUMNS = ("pos_x", "pos_y")
RESAMPLE_POINTS = 200
MESH_SIZE = 5


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the track points whose coordinates are both finite."""
    points = load_table(spark, data_dir, "track_points")
    return points.filter(is_finite("pos_x") & is_finite("pos_y"))


def track_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's distance matrix, with one row per pair of points."""
    pairs = pairwise_distances(
        load_points(spark, data_dir), TRACK_KEY, "point_id", *POSITION_COLUMNS
    )
    return pairs.toDF("track_id", "point_a", "point_b", "distance")


def track_point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's polar coordinates and its distance from the track's chord."""
    points = load_points(spark, data_dir)
    radius, angle = to_polar(POSITION_COLUMNS)
    return with_chord_distance(
        points, TRACK_KEY, POINT_ORDER, *POSITION_COLUMNS, "line_distance"
    ).select(
        "point_id",
        "track_id",
        radius.alias("radius"),
        angle.alias("angle"),
        "line_distance",
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track to 200 equally spaced points so tracks of any length are comparable."""
    return resample_paths(
        load_points(spark, data_dir),
        TRACK_KEY,
        POINT_ORDER,
        *POSITION_COLUMNS,
        RESAMPLE_POINTS,
    )


def track_grid_points(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample each track's bounding box with a regular 5-by-5 grid and as many random points."""
    points = load_points(spark, data_dir)
    bounding_boxes = points.groupBy(*TRACK_KEY).agg(
        F.min("pos_x").alias("left"),
        F.max("pos_x").alias("right"),
        F.min("pos_y").alias("bottom"),
        F.max("pos_y").alias("top"),
    )
    mesh_rows = expand_linspace(
        bounding_boxes, "bottom", "top", MESH_SIZE, "i", "grid_y"
    )
    mesh = expand_linspace(mesh_rows, "left", "right", MESH_SIZE, "j", "grid_x")
    node_key = [*TRACK_KEY, "i", "j"]
    return mesh.select(
        *node_key,
        "grid_x",
        "grid_y",
        interpolate("left", "right", uniform(node_key, seed, "across")).alias(
            "random_x"
        ),
        interpolate("bottom", "top", uniform(node_key, seed, "up")).alias("random_y"),
    )
