"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.functions.draws import uniform
from tablewright.llm.batches import limit_arrow_batch_size
from tablewright.workspace import make_unique_path

BROADCAST_IDS = 500_000
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``id`` and ``text``, dropping null ids and replacing null text with empty strings."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col(quoted(key)).cast("long").alias("id"),
        F.coalesce(quoted(text), F.lit("")).alias("text"),
    ).filter(F.isnotnull("id"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage and reload it, so it survives executor loss.

    Upstream shuffle files are cleaned up immediately instead of at a later garbage collection, so
    a job only needs enough disk for its largest step, not for all of its steps combined.
    """
    spark = df.sparkSession
    path = make_unique_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def filter_by_ids(
    docs: DataFrame, key: str, ids: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi- or anti-join ``docs`` on ``key`` against the ``id`` column of a materialised table.

    Up to ``BROADCAST_IDS`` ids are broadcast to avoid shuffling the document text.
    """
    lookup_ids = ids.select("id").alias("wanted")
    lookup_ids = (
        F.broadcast(lookup_ids)
        if ids.count() <= BROADCAST_IDS
        else lookup_ids.hint("merge")
    )
    return docs.alias("docs").join(
        lookup_ids, F.col(f"docs.{quoted(key)}") == F.col("wanted.id"), how
    )


def deduplicate_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deduplicate rows by id and text. Only rows with a duplicate id are shuffled."""
    counts = docs.groupBy(F.col(quoted(key)).alias("id")).count()
    duplicate_ids = stored(
        counts.filter(F.isnotnull("id") & (F.col("count") > 1)), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    unique_docs, duplicate_docs = (
        filter_by_ids(docs, key, duplicate_ids, how) for how in ("anti", "semi")
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key, text]))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking those with the lowest key hash."""
    key_hash = uniform([quoted(key)], seed, "training sample")
    # Pre-filter so that each task doesn't contribute ``max_rows`` candidates to the top-k.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction).orderBy(key_hash).limit(max_rows)
