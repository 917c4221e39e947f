"""Exact substring deduplication: find and remove passages that occur in multiple documents.

The first pass counts the anchors of the sampled suffixes, most of which occur in only one document.
The second pass extracts the words around the shared anchors. Spark sorts these suffixes, and each
task compares adjacent ones and extends their matches. To handle skew, a hot anchor with too many
suffixes for one task (e.g. licence text) is exploded into windows, which are aggregated by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.aggregates import total
from tablewright.functions.columns import bind_once, quoted
from tablewright.llm.batches import (
    to_list_array,
    flat,
    groups,
    sizes_to_offsets,
    pieces,
    concat_ranges,
)
from tablewright.llm.documents import select_id_and_text, filter_by_ids, stored
from tablewright.llm.sparse_suffixes import (
    FIRST,
    LATER,
    Suffixes,
    to_padded_matrix,
    classify_windows,
)
from tablewright.llm.words import (
    WHITESPACE,
    WORD,
    HashedWords,
    combine_hashes,
    window_hashes,
)
from tablewright.operators.skew import look_up
from tablewright.session import get_shuffle_partitions

Batches = Iterable[pa.RecordBatch]

_SUFFIX_SCHEMA = (
    "anchor long, id long, starts array<long>, before array<int>, after array<int>,"
    " windows array<long>"
)
_MATCH_SCHEMA = (
    "id long, starts array<long>, skipped long, n_words long, is_first boolean"
)
_SUFFIX_CHUNK_SIZE = 20_000
_MIN_HOT_ANCHOR_SUFFIXES = 500


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds and removes passages of at least ``min_words`` words duplicated across documents.

    Words are compared by hash. Matching is case-sensitive and ignores whitespace differences.
    ``anchor_words`` and ``max_suffixes`` (the limit per anchor in one task) only affect performance.
    """

    min_words: int = 50
    anchor_words: int = 12
    max_suffixes: int = 50_000

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("an anchor needs a word, and must fit in a passage")

    def spans(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``first_word`` (0-based), ``n_words`` and ``is_first`` per maximal span.

        ``is_first`` is true if no document with a smaller id contains the span's passages. First
        and non-first spans may overlap. Documents that share no passage with another document
        produce no rows, nor do short, empty or null ones. Duplicate rows do not affect the result.
        """
        texts = select_id_and_text(docs, key, text)
        doc_anchors, suffix_count = self._shared_anchors(texts)
        candidates = filter_by_ids(texts, "id", doc_anchors, "semi").join(
            doc_anchors.hint("merge"), "id"
        )
        suffixes = stored(
            candidates.mapInArrow(self._cut_suffixes, _SUFFIX_SCHEMA), "suffixes"
        )
        is_split = F.size("windows") > 0
        matches = self._sorted_matches(suffixes.filter(~is_split), suffix_count).union(
            self._window_matches(suffixes.filter(is_split))
        )
        occurrences = matches.withColumn("start", F.explode("starts"))
        return _merged(
            occurrences.withColumn("start", F.col("start") + F.col("skipped"))
        )

    def cut(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return all rows with non-first spans and their trailing whitespace removed from the text."""
        duplicates = self.spans(docs, key, text).filter(~F.col("is_first"))
        span = F.struct(
            "first_word", (F.col("first_word") + F.col("n_words")).alias("end")
        )
        doc_spans = duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"))
        joined = rows.join(doc_spans, F.col("row")[key] == F.col("doc_id"), "left")
        original_text = F.col("row")[text]
        deduped_text = F.when(F.isnull("spans"), original_text).otherwise(
            _remove_spans(original_text, F.col("spans"))
        )
        updated_row = F.col("row").withField(quoted(text), deduped_text)
        return joined.select(updated_row.alias("row")).select("row.*")

    def _shared_anchors(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return the anchors each document shares with others, and their total suffix count."""
        anchors = stored(
            texts.mapInArrow(self._list_anchors, "id long, anchor long"), "anchors"
        )
        counts = anchors.groupBy("anchor").agg(F.count("*").alias("n"), _is_shared())
        shared = stored(counts.filter("shared").drop("shared"), "anchors")
        (suffix_count,) = shared.agg(total("n")).first()
        skew_threshold = max(
            suffix_count // get_shuffle_partitions(texts.sparkSession),
            _MIN_HOT_ANCHOR_SUFFIXES,
        )
        flagged = shared.withColumn(
            "crowded", F.col("n") > min(skew_threshold, self.max_suffixes)
        )
        is_hot = F.col("crowded")
        doc_anchors = (
            look_up(anchors, flagged, ["anchor"], row_count="n")
            .filter(is_hot.isNotNull())
            .groupBy("id")
            .agg(
                F.collect_set(F.when(~is_hot, F.col("anchor"))).alias("sorted"),
                F.collect_set(F.when(is_hot, F.col("anchor"))).alias("split"),
            )
        )
        return stored(doc_anchors, "anchors"), suffix_count

    def _sorted_matches(self, suffixes: DataFrame, suffix_count: int) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64("anchor"), F.lit(suffix_count // _SUFFIX_CHUNK_SIZE + 1)
        )
        num_partitions = get_shuffle_partitions(suffixes.sparkSession)
        return (
            suffixes.withColumn("part", F.floor(bucket / num_partitions))
            .repartition(num_partitions, "anchor")
            .sortWithinPartitions("part", "anchor", "after")
            .mapInArrow(self._compare_neighbours, _MATCH_SCHEMA)
        )

    def _list_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            suffixes = Suffixes.of(
                HashedWords.of(chunk["text"]), self.min_words, self.anchor_words
            )
            anchors = suffixes.anchors.view(np.int64)
            yield pa.record_batch(
                {"id": chunk["id"].take(suffixes.text), "anchor": anchors}
            )

    def _cut_suffixes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            words = HashedWords.of(chunk["text"])
            suffixes = Suffixes.of(words, self.min_words, self.anchor_words)
            is_sorted, is_split = (
                _is_listed(suffixes, chunk[name]) for name in ("sorted", "split")
            )
            offsets = sizes_to_offsets(suffixes.repeats)
            start = suffixes.starts[offsets[:-1]]
            doc_offsets = np.repeat(words.offsets[suffixes.text], suffixes.repeats)
            word_codes = np.maximum(words.hashes.astype(np.uint32), 1).view(np.int32)
            after_sizes = suffixes.window_counts + self.min_words - 1 - suffixes.leads
            windows = window_hashes(words.hashes, self.min_words).view(np.int64)
            columns = {
                "anchor": suffixes.anchors.view(np.int64),
                "id": chunk["id"].take(suffixes.text),
                "starts": to_list_array(suffixes.starts - doc_offsets, offsets),
                "before": _gather_slices(word_codes, start, suffixes.leads * is_sorted),
                "after": _gather_slices(
                    word_codes, start + suffixes.leads, after_sizes * is_sorted
                ),
                "windows": _gather_slices(
                    windows, start, suffixes.window_counts * is_split
                ),
            }
            yield pa.record_batch(columns).filter(is_sorted | is_split)

    def _compare_neighbours(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        max_before = self.min_words - self.anchor_words
        for group in groups(batches, "part"):
            (before, before_sizes), (after, after_sizes) = flat(group["before"]), flat(
                group["after"]
            )
            left_padding = max_before - before_sizes
            matrices = to_padded_matrix(
                before, before_sizes, left_padding, max_before
            ), to_padded_matrix(after, after_sizes, 0, self.min_words)
            anchors = group["anchor"].to_numpy()
            ids = group["id"].to_numpy()
            words = np.hstack(matrices).view(np.uint32)
            states = classify_windows(anchors, ids, words, self.min_words)
            for state in (FIRST, LATER):
                row, boundaries = np.nonzero(
                    np.diff(states == state, prepend=False, append=False)
                )
                row = row[::2]
                run_start = boundaries[::2]
                run_end = boundaries[1::2]
                yield pa.record_batch(
                    {
                        "id": ids[row],
                        "starts": group["starts"].take(row),
                        "skipped": run_start - left_padding[row],
                        "n_words": run_end - run_start + self.min_words - 1,
                        "is_first": np.full(len(row), state == FIRST),
                    }
                )

    def _window_matches(self, suffixes: DataFrame) -> DataFrame:
        exploded_windows = F.posexplode("windows").alias("skipped", "window")
        windows = suffixes.select("id", "starts", exploded_windows)
        window_stats = windows.groupBy("window").agg(
            F.min("id").alias("first"), _is_shared()
        )
        shared = stored(window_stats.filter("shared").drop("shared"), "windows")
        matches = look_up(windows, shared, ["window"]).filter(F.isnotnull("first"))
        is_first = F.col("id") == F.col("first")
        return matches.select(
            "id", "starts", "skipped", F.lit(self.min_words), is_first
        )


def _is_shared() -> Column:
    return (F.min("id") < F.max("id")).alias("shared")


def _is_listed(suffixes: Suffixes, anchors_by_text: pa.ListArray) -> np.ndarray:
    anchors, counts = flat(anchors_by_text)
    text_idx = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    lookup_keys = combine_hashes(text_idx, anchors.view(np.uint64))
    return np.isin(
        combine_hashes(suffixes.text.view(np.uint64), suffixes.anchors), lookup_keys
    )


def _gather_slices(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    return to_list_array(values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches with the same document id and ``is_first`` value."""
    window_spec = Window.partitionBy("id", "is_first").orderBy("start")
    end = F.col("start") + F.col("n_words")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = matches.withColumn("gap", F.col("start") > prev_max_end).withColumn(
        "span", F.count_if("gap").over(window_spec)
    )
    spans = with_span_ids.groupBy("id", "is_first", "span").agg(
        F.min("start").alias("first_word"),
        (F.max(end) - F.min("start")).alias("n_words"),
    )
    return spans.select(
        F.col("id").alias("doc_id"), "first_word", "n_words", "is_first"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["first_word"], F.size(words).cast("long"))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.concat_ws(
            "", F.regexp_extract(text, f"^{WHITESPACE}*", 0), F.flatten(segments)
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"{WORD}{WHITESPACE}*"), 0), rebuild_text
    )
