"""Queries that run the operators with default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.llm.bpe import Tokenizer
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.html_text import main_text
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.language_model import InterpolatedModel
from tablewright.llm.pii import PiiTagger
from tablewright.llm.pii_patterns import PATTERN_KINDS
from tablewright.llm.quality import learn_quality_rules, quality_verdict
from tablewright.llm.repeated_passages import RepeatedPassages
from tablewright.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from tablewright.llm.web_archives import fetch_records, locate_records, write_packages
from tablewright.sources.tables import load_table
from tablewright.workspace import make_unique_path

SHARDS = 16
VOCABULARY_FILE = "word_bpe_49k.json"


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, filter result and the learned rule that rejects it, if any."""
    docs = load_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    verdict = evaluate_once(quality_verdict("text", rules))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and return each record's metadata."""
    pages = load_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, make_unique_path(spark, "web-archives"), datetime.now(UTC)
    )
    digest = F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")
    records = fetch_records(locate_records(packages))
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain benchmark text, with each matched item and its position."""
    docs = load_table(spark, data_dir, "documents")
    return find_contamination(docs, load_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = load_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(docs, "doc_id", build_uniform_tree(SHARDS))
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_tree(SHARDS + 1))
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of at least 50 words that are duplicated across documents."""
    return RepeatedPassages().spans(load_table(spark, data_dir, "documents"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the first document in its connected component."""
    return JaccardJoin().classes(load_table(spark, data_dir, "documents"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    docs = load_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", PiiTagger.for_corpus(docs).spans("text").alias("spans")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a trigram model trained on 80% of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return InterpolatedModel().score(
        load_table(spark, data_dir, "documents"), is_held_out
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = load_table(spark, data_dir, "documents")
    tokenized = docs.withColumn("tokens", load_tokenizer().round_trip("text"))
    return tokenized.select("doc_id", "tokens.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
