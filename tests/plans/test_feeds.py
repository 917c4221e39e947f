"""Test the feed loaders against plain Python reference implementations on the same files."""

import csv
import html
import io
import json
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tablewright.plans.credit.records import (
    credit_export_load,
    load_records,
    read_exports,
)
from tablewright.plans.feeds import delimited, movies, pages
from tablewright.sources.delimited import Dialect
from tablewright.sources.text import split_lines
from tests.support import assert_rows, read_parquet_rows, table

TAG_END_PATTERN = r"""(?:"[^"]*"|'[^']*'|[^>])*>"""


def read_feed_contents(data_dir, feed, content_col="body"):
    files = [
        file
        for file in read_parquet_rows(data_dir, "landed_files")
        if file["feed"] == feed
    ]
    return sorted(
        (file["file_id"], file[content_col]) for file in files if file[content_col]
    )


def number(text, convert=float, pattern=r"-?[0-9]+(\.[0-9]+)?"):
    return convert(text) if text and re.fullmatch(pattern, text) else None


def parse_int(text):
    return number(text, int, "-?[0-9]{1,18}")


def try_parse_json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def strip_non_content_html(page):
    return re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "", page)


def html_to_text(markup):
    return " ".join(html.unescape(re.sub(f"<{TAG_END_PATTERN}", "", markup)).split())


def elements(markup, tag):
    """Yield (name, attributes, content) per matching element by splitting on start and end tags."""
    parts = re.split(rf"(?i)<({tag})\b({TAG_END_PATTERN})", markup)[1:]
    for name, attributes, content in zip(parts[::3], parts[1::3], parts[2::3]):
        yield name.lower(), attributes, re.split(rf"(?i)</(?:{tag})\s*>", content)[0]


def extract_table_cells(data_dir):
    return [
        (file_id, table_no, row_no, col_no, tag == "th", html_to_text(cell))
        for file_id, body in read_feed_contents(data_dir, "banks")
        for table_no, (*_, table_html) in enumerate(
            elements(strip_non_content_html(body), "table")
        )
        for row_no, (*_, row_html) in enumerate(elements(table_html, "tr"))
        for col_no, (tag, _, cell) in enumerate(elements(row_html, "td|th"))
    ]


def test_survey_export_preserves_cleaned_answers(spark, any_data):
    expected = []
    for file_id, body in read_feed_contents(any_data, "survey"):
        for line_no, line in list(enumerate(re.split(r"\r?\n", body)))[4:]:
            fields = [
                f.replace("\0", "\r")
                for f in next(csv.reader([line.replace("\r", "\0")]))
            ]
            if 0 < len(fields) <= 6:
                nulls = ("", "NA", "N/A", "NULL", "null", "NaN")
                name, a, b, c, d, note = [
                    None if f in nulls else f for f in fields + [""] * 6
                ][:6]
                name = None if name == "two" else name
                note = None if note == "foo" else note
                values = (
                    name,
                    parse_int(a),
                    parse_int(b),
                    number(c),
                    parse_int(d),
                    note,
                )
                expected.append((file_id, line_no, *values))
    assert_rows(delimited.survey_csv_clean_export(spark, any_data), expected)


def test_answer_export_options_and_quarantine(spark, output):
    files_df = table(
        spark, "file_id long, body string", [(1, "\n\n\n\none,x,2\n1,2,3,4,5,6,7")]
    )
    result = delimited.run_answer_export(
        split_lines(files_df), output, ["b", "a"], header=False
    )
    assert_rows(result, [(2, None)])
    assert (
        "".join(f.read_text() for f in Path(output.path("export")).glob("*.csv"))
        == "2|NULL\n"
    )
    assert_rows(
        spark.read.parquet(output.path("quarantine")), [(1, 5, "1,2,3,4,5,6,7")]
    )


def test_ledger_parsing_matches_csv_module(spark, any_data):
    expected = []
    for file_id, body in read_feed_contents(any_data, "ledger"):
        header, *records = filter(None, csv.reader(io.StringIO(body), delimiter=";"))
        for record_no, fields in enumerate(records):
            if len(fields) == len(header):
                field = {name: text for name, text in zip(header, fields) if text}.get
                values = (
                    field("key1"),
                    field("key2"),
                    number(field("amount")),
                    field("message"),
                )
                expected.append((file_id, record_no, *values))
    assert_rows(delimited.ledger_dialect_read(spark, any_data), expected)


def test_ledger_parsing_supports_custom_dialect(spark):
    body = "message::amount\r\n'a::b\r\nit''s'::1.5\r\nc:d\ne::2\r\nodd\r\n"
    files_df = table(spark, "file_id long, body string", [(1, body)])
    entries_df, rejected_df = delimited.parse_ledgers(
        files_df, Dialect("::", "'", "\r\n")
    )
    assert_rows(
        entries_df.select("message", "amount"), [("a::b\r\nit's", 1.5), ("c:d\ne", 2.0)]
    )
    assert_rows(rejected_df, [(1, 2, "odd")])


def test_movie_genre_indicators(spark, any_data):
    parsed = []
    for file_id, body in read_feed_contents(any_data, "movies"):
        for line_no, line in enumerate(re.split(r"\r?\n", body)):
            fields = line.split("::")
            if len(fields) == 3 and re.fullmatch("[0-9]{1,18}", fields[0]):
                genres = list(dict.fromkeys(filter(None, fields[2].split("|"))))
                parsed.append((file_id, line_no, int(fields[0]), fields[1], genres))
    vocabulary = dict.fromkeys(genre for movie in parsed for genre in movie[-1])
    expected = [
        (*movie, [int(genre in movie[-1]) for genre in vocabulary]) for movie in parsed
    ]
    assert_rows(movies.movie_genre_indicators(spark, any_data), expected)


def test_html_table_cells(spark, any_data):
    assert_rows(pages.html_table_cells(spark, any_data), extract_table_cells(any_data))


def test_bank_closings_by_year(spark, any_data):
    date_col_by_file, year_counts = {}, Counter()
    for file_id, table_no, row_no, col_no, _, text in extract_table_cells(any_data):
        if (table_no, row_no, text) == (0, 0, "Closing Date"):
            date_col_by_file.setdefault(file_id, col_no)
        elif table_no == 0 and row_no > 0 and date_col_by_file.get(file_id) == col_no:
            try:
                year_counts[datetime.strptime(text, "%B %d, %Y").year] += 1
            except ValueError:
                continue
    assert_rows(pages.bank_closings_by_year(spark, any_data), year_counts.items())


def test_page_links(spark, any_data):
    expected = []
    for page in read_parquet_rows(any_data, "pages"):
        anchors = (
            (
                re.search(
                    r"""(?i)\shref=(?:"([^"]*)"|'([^']*)'|([^\s>]*))""", attributes
                ),
                content,
            )
            for _, attributes, content in elements(
                strip_non_content_html(page["html"] or ""), "a"
            )
        )
        links = [
            ("".join(href.groups("")), content) for href, content in anchors if href
        ]
        for link_no, (href, content) in enumerate(links):
            target = re.sub(r"&#?\w+;", lambda entity: html.unescape(entity[0]), href)
            expected.append((page["page_id"], link_no, target, html_to_text(content)))
    assert_rows(pages.page_links(spark, any_data), expected)


def test_credit_exports_handle_malformed_records(spark, awkward_dir):
    result = credit_export_load(spark, awkward_dir)
    assert result.columns == [
        "custid",
        "saved_index",
        "status",
        "age",
        "remark",
        "savings",
    ]
    expected = [
        (1, 0, 0, 30, '甲,"乙"', 1.5),
        (2, 1, None, None, None, 2.0),
        (3, 0, 1, None, "broken \ufffd", 3.5),
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("words", [0, 11, 100])
def test_credit_schema_is_stable_for_any_fraction_of_invalid_values(spark, words):
    records = [
        f"{n},{'high' if n < words else 600},{n if n else 'none'}" for n in range(100)
    ]
    texts = ["custid,bureau_score,remark", *records, ",1,x", "1,2"]
    lines = [(0, *line) for line in enumerate(texts)]
    schema = "file_id long, line_no int, line_text string"
    borrowers_df, rejected_df = read_exports(table(spark, schema, lines))
    assert borrowers_df.dtypes[3:] == [("bureau_score", "double"), ("remark", "string")]
    expected = [(n, None if n < words else 600.0, str(n or "none")) for n in range(100)]
    assert_rows(borrowers_df.drop("saved_index", "status"), expected)
    expected_errors = [(",1,x", "custid"), ("1,2", "field count")]
    expected_errors += [(record, "bureau_score") for record in records[:words]]
    assert_rows(rejected_df.select("line_text", "fault"), expected_errors)


def test_credit_exports_match_credit_table(spark, data_dir):
    expected = {}
    for _, raw in read_feed_contents(data_dir, "credit", "raw_bytes"):
        for record in csv.DictReader(io.StringIO(raw.decode("gbk", "replace"))):
            if (
                None not in record
                and None not in record.values()
                and parse_int(record["custid"])
            ):
                numbers = parse_int(record["age"]), number(record["savings"])
                expected[int(record["custid"])] = *numbers, record["bank_name"] or None
    result = credit_export_load(spark, data_dir)
    assert dict(result.dtypes) == dict(load_records(spark, data_dir).dtypes)
    selected_df = result.select("custid", "age", "savings", "bank_name")
    assert_rows(selected_df, [(custid, *values) for custid, values in expected.items()])


def test_empty_credit_exports_return_empty_dataframe(spark):
    borrowers_df, _ = read_exports(
        table(spark, "file_id long, line_no int, line_text string", [])
    )
    assert (
        borrowers_df.columns == ["custid", "saved_index", "status"]
        and borrowers_df.isEmpty()
    )
