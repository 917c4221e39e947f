"""Benchmark decontamination: find and drop documents that contain near matches of benchmark text.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to
one space. Benchmark items are split into passages with 50% overlap, so partial matches are found
too. Documents are scanned without a shuffle: a size-bounded passage index is sent to every task,
and a benchmark that is too large for one index requires multiple scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import pieces, concat_ranges
from tablewright.llm.characters import SPACE, to_code_points, case_folding_table
from tablewright.llm.documents import select_id_and_text, filter_by_ids, stored
from tablewright.llm.qgram_search import PassageIndex
from tablewright.operators.ordering import number_rows

MAX_INDEXED_CHARACTERS = 2_000_000
_SEARCH_CHUNK_SIZE = 2**19
_OCCURRENCE_SCHEMA = (
    "id long, item_id long, passage long, edits int, start long, end long"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: the maximum edit distance is ``edit_percent`` of a passage's length.

    Items shorter than ``min_length`` characters are too short to indicate contamination and are
    skipped. ``q`` only affects performance, but must be small enough that every match is guaranteed
    to share at least one q-gram with its passage.
    """

    passage_length: int = 80
    min_length: int = 40
    edit_percent: int = 10
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_length, self.passage_length + 1)
        if not len(lengths) or (lengths < self.q * (self.budgets(lengths) + 1)).any():
            raise ValueError(
                "these lengths and edits leave no q-gram that is sure to be shared"
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edit_percent // 100

    def passages(self, item: str) -> list[str]:
        if len(item) < self.min_length:
            return []
        last_start = max(len(item) - self.passage_length, 0)
        starts = [*range(0, last_start, (self.passage_length + 1) // 2), last_start]
        return [item[start : start + self.passage_length] for start in starts]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    key: str = "doc_id",
    text: str = "text",
    indexed_characters: int = MAX_INDEXED_CHARACTERS,
) -> DataFrame:
    """Return one row per matching pair of a document and a ``benchmark`` (item_id, text) item.

    The output columns are ``doc_id``, ``item_id``, ``n_passages`` (distinct passages matched),
    ``min_edits`` (edit distance of the closest match), and ``start`` and ``end`` (code point
    offsets spanning all matches, accurate to within the edit budget). Uncontaminated, null and
    empty documents produce no rows. Duplicate rows in either input do not affect the result.
    """
    texts = select_id_and_text(docs, key, text)
    passages = number_rows(
        _split_into_passages(benchmark, tolerance), ["item_id", "text"], "passage"
    )
    passages_per_scan = max(indexed_characters // tolerance.passage_length, 1)
    scan_results = [
        _search_passages(
            texts,
            passages.take(slice(offset, offset + passages_per_scan)).toArrow(),
            tolerance,
        )
        for offset in range(0, passages.count, passages_per_scan)
    ]
    empty_df = docs.sparkSession.createDataFrame([], _OCCURRENCE_SCHEMA)
    occurrences = reduce(lambda a, b: a.union(b), scan_results or [empty_df])
    return occurrences.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.count_distinct("passage").alias("n_passages"),
        F.min("edits").alias("min_edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    matches = find_contamination(docs, benchmark, tolerance, key=key, text=text)
    contaminated_ids = stored(
        matches.select(F.col("doc_id").alias("id")).distinct(), "contaminated"
    )
    return filter_by_ids(docs, key, contaminated_ids, "anti")


class _NormalizedTexts:
    """Normalised texts in one code point array, separated by sentinel values that never match."""

    def __init__(
        self, texts: Sequence[str], folding_table: np.ndarray, gap: int
    ) -> None:
        codes, self.starts = to_code_points(texts, " " * gap)
        folded = folding_table.take(codes)
        gap_starts = np.append(self.starts, len(codes)) - gap
        folded[concat_ranges(gap_starts, np.full_like(gap_starts, gap))] = 0
        self.kept = folded != SPACE
        self.kept[1:] |= folded[:-1] > SPACE
        self.codes = folded[self.kept]
        self.ends = gap_starts[1:]


def _split_into_passages(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = case_folding_table()
        for chunk in pieces(batches):
            normalized = _NormalizedTexts(chunk["text"].to_pylist(), folding_table, 1)
            joined = normalized.codes.tobytes().decode("utf-32-le")
            rows = [
                {"item_id": item_id, "text": passage}
                for item_id, item in zip(
                    chunk["id"].to_pylist(), joined.split("\0")[1:]
                )
                for passage in tolerance.passages(item.rstrip(" "))
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    items = select_id_and_text(benchmark, "item_id", "text")
    return items.mapInArrow(extract_passages, "item_id long, text string").distinct()


def _search_passages(
    texts: DataFrame, passages: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    passage_texts = passages["text"].to_pylist()
    lengths = np.array([len(passage) for passage in passage_texts])
    index = PassageIndex(passage_texts, tolerance.budgets(lengths), tolerance.q)
    item_ids = passages["item_id"].to_numpy()
    passage_ids = passages["passage"].to_numpy()
    gap = int(tolerance.budgets(lengths).max()) + 1

    def search_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding_table = case_folding_table()
        for chunk in pieces(batches, _SEARCH_CHUNK_SIZE):
            normalized = _NormalizedTexts(chunk["text"].to_pylist(), folding_table, gap)
            original_offsets = np.flatnonzero(normalized.kept)
            for passage_idx, end, edits in index.search(normalized.codes):
                positions = [
                    end - lengths[passage_idx],
                    end - (lengths[passage_idx] + 1) // 2,
                    end - 1,
                ]
                first, middle, last = original_offsets.take(positions, mode="clip")
                doc_idx = normalized.starts.searchsorted(middle, "right") - 1
                yield pa.record_batch(
                    {
                        "id": chunk["id"].take(doc_idx),
                        "item_id": item_ids[passage_idx],
                        "passage": passage_ids[passage_idx],
                        "edits": edits,
                        "start": np.maximum(first - normalized.starts[doc_idx], 0),
                        "end": np.minimum(last + 1, normalized.ends[doc_idx])
                        - normalized.starts[doc_idx],
                    }
                )

    return stored(texts.mapInArrow(search_texts, _OCCURRENCE_SCHEMA), "quotations")
