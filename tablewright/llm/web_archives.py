"""Write web archives to ZIP packages and read them by byte range, without extracting them.

Packages follow the WACZ layout: WARC files are stored without ZIP compression under ``archive/``,
and CDXJ files under ``indexes/`` give the location of each record. Listing a package reads only its
central directory and indexes. The listing is a DataFrame, so it can be filtered and is
repartitioned before any record is fetched. Tasks open packages through PyArrow, which must support
the underlying file system.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import quoted
from tablewright.llm.documents import stored
from tablewright.llm.warc_records import decode_record, encode_record
from tablewright.llm.zip_directory import STORED, ArchiveError, read_directory
from tablewright.operators.skew import look_up
from tablewright.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 128 * 2**20
# Records that start in the same byte range of this size are coalesced into a single read.
RANGE_BYTES = 2**20

_ARCHIVE_NAME = "data.warc.gz"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_LOCATION_SCHEMA = "package string, url string, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary"
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per row and return a manifest with ``package`` and ``records`` columns.

    Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the row with the largest
    id is written as a response and the others as revisits of it. Rows with a null id, or that share
    the largest id, are also responses. Null HTML becomes an empty payload, a null or empty URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.

    Each task attempt writes its own files, and the manifest includes only successful attempts.
    Always read packages from the manifest rather than by listing ``output_dir``.
    """
    payload = F.coalesce(quoted(html), F.lit("")).cast("binary")
    captures_df = pages.select(
        F.col(quoted(key)).cast("long").alias("id"),
        F.col(quoted(url)).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates_df = (
        captures_df.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("content")
        .agg(F.max("id").alias("response"), F.min("id").alias("earliest"))
        .where(F.col("earliest") < F.col("response"))
        .drop("earliest")
    )
    refers_to = F.when(F.col("id") < F.col("response"), F.col("response")).alias(
        "refers_to"
    )
    joined_df = look_up(captures_df, stored(duplicates_df, "copied-pages"), ["content"])
    captured_utc = captured_at.astimezone(UTC)

    def write_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _encode_records(batches, captured_utc)
        for first in records:
            path = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                path, chain([first], records), captured_utc, package_bytes
            )
            yield pa.record_batch({"package": [path], "records": [count]})

    records_df = joined_df.select("id", "url", "payload", refers_to)
    return stored(
        records_df.mapInArrow(write_records, "package string, records long"), "packages"
    )


def locate_records(packages: DataFrame, path_col: str = "package") -> DataFrame:
    """Return the ``package``, ``url``, ``offset`` and ``length`` of every indexed record.

    Null paths are skipped and duplicate paths are read once. Raises ``ArchiveError`` if a package
    is corrupt, has no index or applies ZIP compression to its archives.
    """
    schema = to_arrow_schema(StructType.fromDDL(_LOCATION_SCHEMA))

    def read_indexes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (package,) in _rows(batches):
            with _open_package(package) as file:
                for entries in _read_index_entries(file):
                    rows = [{"package": package, **entry} for entry in entries]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths_df = packages.select(F.col(quoted(path_col)).alias("package")).dropna()
    partitioned_df = paths_df.repartition(
        get_shuffle_partitions(packages.sparkSession), "package"
    ).distinct()
    return partitioned_df.mapInArrow(read_indexes, _LOCATION_SCHEMA)


def fetch_records(locations: DataFrame) -> DataFrame:
    """Fetch the records listed by ``locate_records``, with the ``warc_records.Record`` schema."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (package, _), rows in groupby(_rows(batches), key=lambda row: row[:2]):
            spans = [(offset, offset + length) for *_, offset, length in rows]
            read_start, read_end = spans[0][0], max(end for _, end in spans)
            with _open_package(package) as file:
                data = file.read_at(read_end - read_start, read_start)
                records = [
                    decode_record(data[start - read_start : end - read_start])
                    for start, end in spans
                ]
            yield pa.RecordBatch.from_pylist(list(map(vars, records)), schema)

    range_id = F.floor(F.col("offset") / RANGE_BYTES).alias("stretch")
    return (
        locations.select("package", range_id, "offset", "length")
        .dropna()
        # Fix the partition count: these small rows don't reflect how much each task will read.
        .repartition(
            get_shuffle_partitions(locations.sparkSession), "package", "stretch"
        )
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_ranges, _RECORD_SCHEMA)
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _encode_records(
    batches: Iterable[pa.RecordBatch], captured_at: datetime
) -> Iterator[tuple[str, bytes]]:
    for page_id, url, payload, refers_to in _rows(batches):
        target_uri = _UNSAFE_URL_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
        )
        yield target_uri, encode_record(
            page_id, target_uri, payload, refers_to, captured_at
        )


def _write_package(
    path: str,
    records: Iterable[tuple[str, bytes]],
    captured_at: datetime,
    target_bytes: int,
) -> int:
    """Write records until the archive reaches ``target_bytes``, and return the number written."""
    file_system, location = FileSystem.from_uri(path)
    file_system.create_dir(location.rpartition("/")[0])
    index_lines, offset = [], 0
    with (
        file_system.open_output_stream(location, buffer_size=RANGE_BYTES) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for url, record in records:
                entry = {
                    "url": url,
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{url} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
                )
                offset += archive.write(record)
                if offset >= target_bytes:
                    break
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index_lines)), zipfile.ZIP_DEFLATED
        )
    return len(index_lines)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, location = FileSystem.from_uri(package)
    try:
        with file_system.open_input_file(location) as file:
            yield file
    except (ValueError, zlib.error) as error:
        raise ArchiveError(f"cannot read {package}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[list[dict]]:
    """Yield the entries of each index, with offsets relative to the start of the package."""
    members = read_directory(file)
    archives = {
        name.removeprefix("archive/"): (member.data_offset(file), member.size)
        for name, member in members.items()
        if name.startswith("archive/") and member.method == STORED
    }

    def parse_entry(line: bytes) -> dict:
        entry = json.loads(line.split(b" ", 2)[-1])
        name = entry["filename"]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if name not in archives:
            raise ArchiveError(f"the archive {name} is absent or compressed")
        start, size = archives[name]
        if not 0 <= offset < offset + length <= size:
            raise ArchiveError(f"an index entry lies outside {name}")
        return {"url": entry.get("url"), "offset": start + offset, "length": length}

    indexes = [
        member for name, member in members.items() if _INDEX_NAME.fullmatch(name)
    ]
    if not indexes:
        raise ArchiveError("there is no index")
    for index in indexes:
        content = index.read(file)
        lines = (
            gzip.decompress(content) if index.name.endswith(".gz") else content
        ).splitlines()
        yield [
            parse_entry(line)
            for line in lines
            if line and not line.startswith(b"!meta ")
        ]
