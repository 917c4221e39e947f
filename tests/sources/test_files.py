"""Test reading and writing text, CSV, HTML and JSON. Malformed bytes and markup are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.sources.csv_files import read_csv, write_csv
from tablewright.sources.delimited import Dialect
from tablewright.sources.json_documents import parse_objects
from tablewright.sources.text import read_files, read_lines
from tests.support import assert_rows, evaluate, get_physical_plan, settings, table

FILE_SCHEMA = "file_id long, body string"


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "long": [f"line {n}" if n % 7 else "" for n in range(600)],
        "short": ["a", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = read_lines(spark, str(tmp_path))
    rows = [
        (row.file_id.rsplit("/")[-1], row.line_no, row.line_text)
        for row in result.collect()
    ]
    assert_rows(
        rows,
        [(name, *line) for name, lines in files.items() for line in enumerate(lines)],
    )


def test_reads_files_and_lines_with_custom_encoding(spark, tmp_path):
    (tmp_path / "export").write_bytes("银行\n".encode("gbk") + b"\xff")
    assert_rows(read_files(spark, str(tmp_path), "gbk").select("body"), [("银行\n�",)])
    assert_rows(
        read_lines(spark, str(tmp_path), "gbk").drop("file_id"), [(0, "银行"), (1, "�")]
    )


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,x,day,at,ok,word,no.values\n"
        "1,2,2024-02-29,2024-01-01,TRUE,foo,\n"
        "NA,1e-3,NULL,2023-03-12 02:30:00,false,7,N/A\n"
        "-9,,,,,bar,\n"
    )
    df, _ = read_csv(
        spark, str(tmp_path), column_markers={"n": ["-9"], "word": ["foo"]}
    )
    expected_types = [
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "boolean",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in df.dtypes] == expected_types
    expected = [
        (1, 2.0, date(2024, 2, 29), datetime(2024, 1, 1), True, None, None),
        (None, 0.001, None, datetime(2023, 3, 12, 2, 30), False, "7", None),
        (None, None, None, None, None, "bar", None),
    ]
    assert_rows(df, expected)


def test_explicit_schema_matches_columns_by_name_and_rejects_invalid_rows(
    spark, tmp_path
):
    valid_lines = [
        'x,"[1, null]",2.0',
        "x,[ 1. nan],9007199254740993.0",
        "x,[],1e+16",
        ",,",
    ]
    invalid_lines = {
        "x,,seven": "id",
        "x,,2.5": "id",
        "x,,9223372036854775808": "id",
        "x,[1 two],?": "id, ports",
        "x,,1,surplus": "field count",
        "x": "field count",
    }
    (tmp_path / "a.csv").write_text(
        "\n".join(["extra,ports,id", *valid_lines, *invalid_lines])
    )
    df, rejected_df = read_csv(
        spark, str(tmp_path), "id long, ports array<int>, absent date"
    )
    assert df.dtypes == [("id", "bigint"), ("ports", "array<int>")]
    assert_rows(
        df, [(2, [1, None]), (2**53 + 1, [1, None]), (10**16, []), (None, None)]
    )
    assert_rows(rejected_df.select("record_text", "fault"), invalid_lines.items())
    assert rejected_df.first().file.endswith("a.csv")


def test_invalid_utf8_is_replaced_without_python_udf(spark, tmp_path):
    (tmp_path / "page").write_bytes("é".encode() + b"\xff!")
    files_df = read_files(spark, str(tmp_path), "UTF8")
    assert_rows(files_df.select("body"), [("é\ufffd!",)])
    assert "Python" not in get_physical_plan(files_df)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip(spark, tmp_path, header):
    schema = "id long, text string"
    path = str(tmp_path / "export")
    rows = [(2**62 + 1, ' a::b "c" \\'), (2, "two\nlines"), (3, None), (None, "é")]
    options = {"header": header, "dialect": Dialect(separator="::")}
    write_csv(table(spark, schema, rows), path, null_text="NULL", **options)
    assert_rows(
        read_csv(spark, path, schema, multi_line=True, **options).accepted, rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(table(spark, schema, rows), path)


def test_dialect_parsing_matches_csv_module_on_random_input(spark):
    rng = random.Random(8)
    dialect = Dialect(separator=";")
    bodies = [
        "".join(rng.choices('a \\$;;""\n', k=rng.randrange(25))) for _ in range(3_000)
    ]
    split_expr = F.transform(dialect.records("body"), dialect.fields)
    expected = [
        list(filter(None, csv.reader(io.StringIO(body), delimiter=";")))
        for body in bodies
    ]
    assert evaluate(spark, "body string", zip(bodies), split_expr) == expected


def test_json_field_type_mismatch_does_not_reject_document(spark):
    bodies = ['{"n": "many", "s": "kept"}', '{"n": [1, {"s": "inner"}], "s": "kept"}']
    parsed_df, rejected_df = parse_objects(
        table(spark, FILE_SCHEMA, enumerate(bodies)), "n long, s string"
    )
    assert_rows(parsed_df.select("document.*"), [(None, "kept")] * 2)
    assert rejected_df.isEmpty()
