"""Tests for WACZ round trips and third-party packages. Some inputs are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablewright.llm.queries import archived_pages
from tablewright.llm.warc_records import decode_record, encode_record
from tablewright.llm.web_archives import fetch_records, locate_records, write_packages
from tablewright.llm.zip_directory import ArchiveError, read_directory
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_prose
from tests.support import assert_rows, read_parquet_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def build_zip(members, comment=b"", method=zipfile.ZIP_STORED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(name, content)
    return buffer.getvalue()


def build_third_party_package(method=zipfile.ZIP_STORED, shift=0):
    """Build a package with two uncompressed WARCs and a gzipped index that stores numbers as strings."""
    members, index_lines = {}, ["!meta 0 {}"]
    for name in ("a", "b"):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:{name}\r\n"
        record = f"{header}Content-Length: 3\r\n\r\n{name * 3}\r\n\r\n".encode()
        members[f"archive/{name}.warc"] = b"padding" + record
        location = {
            "filename": f"{name}.warc",
            "offset": str(7 + shift),
            "length": str(len(record)),
        }
        index_lines.append(
            f"urn:{name} 2024 {json.dumps({'url': f'urn:{name}', **location})}"
        )
    index = gzip.compress("\n".join(index_lines).encode())
    return build_zip({**members, "indexes/index.cdx.gz": index}, method=method)


def locate_package_records(spark, directory, content):
    (directory / "package.wacz").write_bytes(content)
    path = str(directory / "package.wacz")
    return locate_records(table(spark, "package string", [(path,), (path,), (None,)]))


def test_round_trip_stores_large_duplicates_as_revisit_records(
    spark, tmp_path, any_layout
):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    adversarial_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00PK\x05\x06"
    rows = [(n, large_html) for n in (-3, 1, 5, 2**62, 2**62, None)]
    rows += [
        (10, small_html),
        (11, small_html),
        (12, None),
        (13, ""),
        (14, adversarial_html),
        (15, generate_prose(0, 400_000)),
    ]
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, "http://example.org/", html) for page_id, html in rows],
    )
    pages = pages.withColumns(
        {name: F.lit(0) for name in [*CONFLICTING_COLUMNS, "payload", "response"]}
    )
    packages = write_packages(
        pages.coalesce(1), str(tmp_path), CAPTURED_AT, package_bytes=1_000
    )
    assert packages.count() > 2 and packages.agg(F.sum("records")).first()[0] == len(
        rows
    )

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        if page_id in (-3, 1, 5):
            return page_id, "revisit", 2**62, len(payload), sha1(html), None
        return page_id, "response", None, len(payload), sha1(html), payload

    records = fetch_records(locate_records(packages)).drop("url")
    assert_rows(records, [build_expected_record(*row) for row in rows])
    for file in tmp_path.iterdir():
        with zipfile.ZipFile(file) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_urls_are_sanitised_to_prevent_header_injection(spark, tmp_path):
    urls = [None, "", "http://é.example/a b\r\nWARC-Type: x"]
    pages = table(spark, PAGE_SCHEMA, [(n, url, "") for n, url in enumerate(urls)])
    records = fetch_records(
        locate_records(write_packages(pages, str(tmp_path), CAPTURED_AT))
    )
    escaped_urls = [
        "about:blank",
        "about:blank",
        "http://é.example/a%20b%0D%0AWARC-Type:%20x",
    ]
    assert_rows(records.select("page_id", "url"), enumerate(escaped_urls))


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages = write_packages(table(spark, PAGE_SCHEMA, []), str(tmp_path), CAPTURED_AT)
    assert fetch_records(locate_records(packages)).isEmpty() and not list(
        tmp_path.iterdir()
    )


def test_fetches_record_by_url_from_third_party_package(spark, tmp_path):
    locations = locate_package_records(spark, tmp_path, build_third_party_package())
    assert locations.count() == 2
    record = (None, "urn:b", "resource", None, 3, None, b"bbb")
    assert_rows(fetch_records(locations.filter("url = 'urn:b'")), [record])


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (build_third_party_package()[:-9], "no end of a central directory"),
        (
            build_third_party_package(method=zipfile.ZIP_DEFLATED),
            "absent or compressed",
        ),
        (build_third_party_package(shift=1), "lies outside"),
        (build_third_party_package(shift=-1), "points at no record"),
        (build_zip({"archive/a.warc": b""}), "no index"),
    ],
    ids=["cut off", "compressed", "beyond", "beside", "no index"],
)
def test_unreadable_packages_raise_descriptive_errors(
    spark, tmp_path, content, complaint
):
    with pytest.raises(PythonException, match=f"package.wacz.*{complaint}"):
        fetch_records(locate_package_records(spark, tmp_path, content)).collect()


@pytest.mark.parametrize("zip64_limit", [2**31 - 1, 10])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64_limit, method):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    members = {"large": bytes(range(256)) * 9, "ünï/cöde": b"tiny", "empty": b""}
    content = build_zip(members, b"PK\x05\x06" + bytes(40), method)
    assert (b"PK\x06\x06" in content) == (zip64_limit == 10)
    file = pa.BufferReader(content)
    assert {
        name: member.read(file) for name, member in read_directory(file).items()
    } == members


def test_reads_zip64_member_at_offset_above_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        member = read_directory(file)["far"]
        assert (member.header_offset, member.read(file)) == (5 * 2**30, b"away")


def test_detects_corrupted_and_truncated_data():
    file = pa.BufferReader(build_zip({"member": b"sound"}).replace(b"sound", b"spoil"))
    with pytest.raises(ArchiveError, match="checksum"):
        read_directory(file)["member"].read(file)
    record = gzip.decompress(encode_record(1, "urn:a", b"payload", None, CAPTURED_AT))
    with pytest.raises(ArchiveError, match="shorter"):
        decode_record(record[:-6])


def test_query_returns_size_and_digest_for_every_page(spark, data_dir):
    expected = [
        (page["page_id"], len(page["html"].encode()), sha1(page["html"]))
        for page in read_parquet_rows(data_dir, "pages")
    ]
    assert_rows(
        archived_pages(spark, data_dir).drop("record_type", "refers_to"), expected
    )
