"""Score documents with an n-gram language model trained on their own corpus.

The model is never collected to the driver or pruned. Texts are stored as token blocks. For each
order, every block's distinct n-grams are shuffled to shards that sum their counts, and the totals
are joined back. Only a bounded histogram, used to fit the mixture weights, is collected. N-grams
are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import total
from tablewright.functions.columns import quoted
from tablewright.functions.draws import uniform
from tablewright.llm import packets
from tablewright.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    flat,
    groups,
    limit_arrow_batch_size,
    pieces,
)
from tablewright.llm.documents import filter_by_ids, stored
from tablewright.llm.interpolation import (
    MAX_ORDER,
    TokenBlock,
    TrainingStats,
    quantize_events,
    learn_weights,
)

Batches = Iterable[pa.RecordBatch]

# Text roles: held out, training or tuning. All are scored; tuning texts are also training data.
_SCORED, _COUNTED, _TUNING = range(3)
_BLOCK_SCHEMA = (
    "role int, ids array<long>, lengths array<long>, tokens binary, n_tokens long"
)
_SCORE_SCHEMA = "doc_id long, role int, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class InterpolatedModel:
    """Interpolated n-gram model with mixture weights tuned by leave-one-out estimation.

    ``tuning_share`` is the fraction of training documents, sampled by id, used for tuning.
    """

    order: int = 3
    tuning_share: float = 0.125
    block_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(f"the order must be 1 to {MAX_ORDER}")

    def score(
        self, docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Train on the rows where ``held_out`` is false or null, then score every row.

        Tokens are the ASCII-lowercased words plus an end token; a null text has only the end token.
        Duplicate rows are counted each time. The output columns are ``doc_id``, ``held_out``,
        ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the log10
        probabilities ``base_score`` (unigrams only) and ``score``. Both are 0 if there are no
        training rows.
        """
        limit_arrow_batch_size(docs.sparkSession)
        ids = F.col(quoted(key)).cast("long")
        is_tuning = uniform([ids], 0, "tuning") < self.tuning_share
        texts = docs.select(
            ids.alias("id"),
            F.col(quoted(text)).alias("text"),
            F.when(held_out, _SCORED)
            .when(is_tuning, _TUNING)
            .otherwise(_COUNTED)
            .alias("role"),
        )
        packed = texts.mapInArrow(self._pack_blocks, _BLOCK_SCHEMA)
        blocks = stored(
            packed.withColumn("block", F.monotonically_increasing_id()), "tokens"
        )
        is_training = F.col("role") != _SCORED
        total_tokens, train_texts, train_tokens = blocks.agg(
            total("n_tokens"),
            total(F.when(is_training, F.size("lengths"))),
            total(F.when(is_training, F.col("n_tokens"))),
        ).first()

        shards = packets.shard_count(total_tokens)
        ngram_totals = {
            f"totals_{n}": _count_ngrams(blocks, n, shards)
            for n in range(self.order, 0, -1)
        }
        (distinct_tokens,) = (
            ngram_totals["totals_1"].agg(total("distinct_keys")).first()
        )
        stats = TrainingStats(train_texts, train_tokens, distinct_tokens)
        weights = self._tune(
            blocks.filter(F.col("role") == _TUNING), ngram_totals, stats
        )

        def score_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
            for row in groups(batches, "block"):
                block, counts = self._with_counts(row)
                estimates, buckets = stats.estimates(block, counts)
                interpolated = (weights.take(buckets, axis=1) * estimates).sum(axis=0)
                yield pa.record_batch(
                    {
                        "doc_id": row["ids"].flatten(),
                        "role": pa.repeat(row["role"][0], len(block.lengths)),
                        "n_tokens": block.lengths,
                        "n_known": block.per_text(np.sign(counts[0])),
                        "base_score": block.per_text(np.log10(estimates[0])),
                        "score": block.per_text(np.log10(interpolated)),
                    }
                )

        scores = packets.join_totals(blocks, ngram_totals).mapInArrow(
            score_blocks, _SCORE_SCHEMA
        )
        return scores.select(
            "doc_id",
            (~is_training).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )

    def _tune(
        self,
        blocks: DataFrame,
        ngram_totals: dict[str, DataFrame],
        stats: TrainingStats,
    ) -> np.ndarray:
        def count_events(batches: Batches) -> Iterator[pa.RecordBatch]:
            for row in groups(batches, "block"):
                codes = quantize_events(
                    *stats.estimates(*self._with_counts(row), deleted=True)
                )
                yield pa.record_batch(
                    list(np.unique(codes, return_counts=True)), ["cell", "n"]
                )

        block_ids = blocks.select(F.col("block").alias("id"))
        tuning_totals = {
            name: filter_by_ids(df, "block", block_ids, "semi")
            for name, df in ngram_totals.items()
        }
        partial_counts = packets.join_totals(blocks, tuning_totals).mapInArrow(
            count_events, "cell long, n long"
        )
        histogram = (
            partial_counts.groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .sort_by("cell")
        )
        return learn_weights(
            histogram["cell"].to_numpy(), histogram["n"].to_numpy(), self.order
        )

    def _pack_blocks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, self.block_bytes):
            for role in chunk["role"].unique():
                rows = chunk.filter(pc.equal(chunk["role"], role))
                block = TokenBlock.of_texts(rows["text"])
                yield pa.record_batch(
                    {
                        "role": pa.repeat(role, 1),
                        "ids": to_list_array(rows["id"], [0, len(rows)]),
                        "lengths": to_list_array(block.lengths, [0, len(rows)]),
                        "tokens": [block.to_bytes()],
                        "n_tokens": [len(block.hashes)],
                    }
                )

    def _with_counts(self, row: pa.RecordBatch) -> tuple[TokenBlock, list[np.ndarray]]:
        block = _deserialize_block(row)
        orders = range(1, self.order + 1)
        return block, [
            block.look_up(n, packets.unpack_totals(row[f"totals_{n}"])) for n in orders
        ]


def _deserialize_block(row: pa.RecordBatch) -> TokenBlock:
    return TokenBlock.from_bytes(row["tokens"][0].as_py(), flat(row["lengths"])[0])


def _count_ngrams(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    def count_block_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in groups(batches, "block"):
            ngrams, counts = np.unique(
                _deserialize_block(row).grams(order), return_counts=True
            )
            is_training = row["role"][0].as_py() != _SCORED
            block_id = row["block"][0].as_py()
            yield packets.build_count_packets(
                block_id, ngrams, counts * is_training, shards
            )

    count_packets = blocks.drop("ids").mapInArrow(
        count_block_ngrams, packets.COUNT_PACKET_SCHEMA
    )
    return stored(packets.aggregate_counts(count_packets), "gram-counts")
