"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage consumes the output of the previous one. Its result is written to shared storage and
read back, so losing an executor never triggers recomputation of an earlier stage. All stages except
the last preserve their input columns, including any extra ones, and empty input produces empty
output. ``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.documents import stored
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.pii import PiiTagger
from tablewright.llm.quality import filter_by_quality, learn_quality_rules
from tablewright.llm.queries import load_tokenizer
from tablewright.session import build_session
from tablewright.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the fixed checks or learned quality rules."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per cluster and all documents with no words."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    redacted_df = docs.withColumn("text", PiiTagger.for_corpus(docs).redact("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded``. Null text has no tokens."""
    return docs.select(
        "doc_id", load_tokenizer().round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        "tokens.decoded",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the Parquet table of tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
