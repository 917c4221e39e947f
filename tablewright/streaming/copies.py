"""Deduplication of rows that a stream delivers more than once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, no matter how often or how late it is redelivered.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key. Each Arrow
    batch is deduplicated before the shuffle, so a producer stuck in a loop can't overload that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
