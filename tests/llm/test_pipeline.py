"""Check that each pipeline stage is applied to the output. Low-quality text and PII are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import assert_rows, collect_rows, table

ITEM = generate_prose(900, 40)
CLEAN_DOCS = [(n, generate_prose(n, 120)) for n in range(30)]
LOW_QUALITY_DOCS = [
    (n, generate_prose(n, 120).replace(" ", "## ")) for n in range(30, 45)
]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[0][1]),
    (51, replace_random_words(CLEAN_DOCS[1][1], 1, 0)),
]
CONTAMINATED_DOCS = [(60, f"{generate_prose(60, 60)} {ITEM}")]
PII_DOCS = [(70, f"{generate_prose(70, 60)} ann@example.org")]
EDGE_CASE_DOCS = list(enumerate(EDGE_CASE_TEXTS, start=80))


def write_tables(spark, output_dir, rows):
    labels = [(doc_id, int(doc_id < 30)) for doc_id, _ in rows if doc_id < 40]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(
            spark, "item_id long, text string", [(1, ITEM)] if rows else []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + PII_DOCS
        + EDGE_CASE_DOCS
    )
    return write_tables(spark, tmp_path_factory.mktemp("planted"), rows)


def test_tokenizes_only_clean_and_redacted_documents(spark, planted_dir):
    decoded = dict(
        collect_rows(
            corpus_pipeline.run(spark, planted_dir).select("doc_id", "decoded")
        )
    )
    assert set(decoded) == {*range(30), 70}
    assert decoded[70].endswith("[</w> email</w> ]</w>")


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [doc_id for doc_id, _ in LOW_QUALITY_DOCS + EDGE_CASE_DOCS]),
        ("near_duplicates", [50, 51]),
        ("decontamination", [60]),
        ("pii", []),
    ],
)
def test_single_stage_preserves_schema_and_unaffected_rows(
    spark, planted_dir, stage, dropped
):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, planted_dir)
    assert result.dtypes == docs.dtypes
    unaffected_df = docs.filter(~F.col("doc_id").isin(70, *dropped))
    assert_rows(result.filter("doc_id != 70"), collect_rows(unaffected_df))
    assert result.filter("doc_id = 70 AND n_chars = length(text)").count() == 1


def test_empty_input_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "decoded"]
        and result.isEmpty()
    )
