"""Movie catalogue feeds, with one ``id::title::genres`` record per line and ``|`` between genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.strings import matches_fully, split_on
from tablewright.operators.categoricals import build_vocabulary, multi_hot_encode
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.parsed import ParseResult
from tablewright.sources.tables import load_feed
from tablewright.sources.text import split_lines

LINE_KEY = ["file_id", "line_no"]
COLUMN_PREFIX = "Genre_"


def parse_movies(lines: DataFrame) -> ParseResult:
    """Parse lines with three fields and a numeric id, and reject the rest.

    Each movie's genres are deduplicated, preserving their order.
    """
    rows = lines.withColumn("fields", evaluate_once(split_on("line_text", "::")))
    movie_id, title, genres = (F.get("fields", index) for index in range(3))
    is_valid = (F.size("fields") == 3) & matches_fully(movie_id, r"\d{1,18}")
    movies = rows.filter(is_valid).select(
        *LINE_KEY,
        movie_id.try_cast("long").alias("movie_id"),
        title.alias("title"),
        F.array_distinct(F.array_remove(split_on(genres, "|"), "")).alias("genres"),
    )
    return ParseResult(movies, rows.filter(~is_valid).drop("fields"))


def run_genre_indicators(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the genre ``vocabulary`` in first-seen order, and the multi-hot encoded ``movies``."""
    movies = output.write_parsed("catalogue", parse_movies(lines))
    vocabulary = build_vocabulary(movies, "genres", LINE_KEY)
    genre_columns = vocabulary.withColumn(
        "column_name", F.concat(F.lit(COLUMN_PREFIX), "category")
    )
    output.write("vocabulary", genre_columns.toDF("position", "genre", "column_name"))
    return output.write(
        "movies", multi_hot_encode(movies, LINE_KEY, "genres", vocabulary)
    )


def movie_genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the genres of every catalogued movie for use as model features."""
    lines = split_lines(load_feed(spark, data_dir, "movies"))
    return run_genre_indicators(lines, OutputFolder.fresh(spark, "movie_genres"))
