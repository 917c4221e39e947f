"""Tests for exactly-once streaming results across late files, restarts and failed batches."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.jobs import FileStreamSource
from tablewright.streaming.purchases import count_rows_per_customer, keep_customer_days
from tablewright.streaming.sensors import keep_sensor_sums
from tablewright.streaming.upserts import UpsertTable
from tests.support import NAN, make_arrow_table, assert_rows, settings, table

JANUARY = date(2022, 1, 5)
MARCH = date(2022, 3, 1)


@pytest.fixture
def land(tmp_path):
    def write_file(table_name, rows):
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[table_name], rows),
            input_dir / str(len(list(input_dir.iterdir()))),
        )

    return write_file


@pytest.fixture
def run(spark, tmp_path):
    source = FileStreamSource(str(tmp_path / "arrivals"), files_per_batch=1)
    return lambda job: job(spark, source, str(tmp_path / "job")).finish()


def test_late_purchases_update_daily_totals(spark, tmp_path, land, run):
    invalid_date_row = (3, 20220230, 1, 1.0, JANUARY)
    land("purchases", [(1, 20220105, 2, 10.0, JANUARY)] * 2 + [invalid_date_row])
    assert_rows(run(keep_customer_days), [(1, JANUARY, 2, 4, 20.0, 5.0, JANUARY)])
    land("purchases", [(1, 20220105, -4, NAN, MARCH)])
    land("purchases", [(2, 20220301, None, 3.0, MARCH)])
    expected = [
        (1, JANUARY, 3, 0, 20.0, None, MARCH),
        (2, MARCH, 1, 0, 3.0, None, MARCH),
    ]
    assert_rows(run(keep_customer_days), expected)
    assert_rows(run(keep_customer_days), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "job" / "quarantine")), [invalid_date_row]
    )


@pytest.mark.parametrize(
    "chosen", [False, True], ids=["by default", "if the session chose one"]
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, land, chosen
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    land("purchases", [(1, 20220105, 2, 10.0, JANUARY)])
    with settings(spark, {provider_key: hdfs_provider}):
        if not chosen:
            spark.conf.unset(provider_key)
        job = keep_customer_days(
            spark, FileStreamSource(str(tmp_path / "arrivals")), str(tmp_path / "job")
        )
        assert_rows(job.finish(), [(1, JANUARY, 1, 2, 10.0, 5.0, JANUARY)])
        assert spark.conf.get(provider_key, None) == (hdfs_provider if chosen else None)
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert ("rocksdbPutCount" in state_operator.customMetrics) != chosen


def test_batch_retry_after_write_does_not_double_count(monkeypatch, land, run):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("a failure that is made up for the test")

    land("purchases", [(1, None, None, None, JANUARY)])
    run(count_rows_per_customer)
    land("purchases", [(1, None, None, None, MARCH), (2, None, None, None, MARCH)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run(count_rows_per_customer)
    assert_rows(run(count_rows_per_customer), [(1, 2), (2, 1)])


def test_deduplicates_redelivered_readings_after_restart(land, run):
    def make_reading(reading_id, minute, value, sensor="fan"):
        return (
            reading_id,
            sensor,
            datetime(2023, 3, 12, 2, minute),
            None,
            value,
            *[None] * 4,
        )

    land(
        "readings",
        [
            make_reading(1, 0, 1.5),
            make_reading(2, 59, NAN),
            make_reading(3, 0, 9.0, None),
        ],
    )
    run(keep_sensor_sums)
    land(
        "readings",
        [make_reading(1, 0, 1.5), make_reading(4, 4, 2.0), make_reading(4, 4, 2.0)],
    )
    expected = [
        ("fan", datetime(2023, 3, 12, 2, 0), 2, 2, 3.5),
        ("fan", datetime(2023, 3, 12, 2, 55), 1, 0, 0.0),
    ]
    assert_rows(run(keep_sensor_sums), expected)


def test_upsert_is_idempotent_across_compactions(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    for batch_id, changes in enumerate([{1: 1, 2: 1}, {2: 5, 3: 1}, {1: None}, {}]):
        expected |= changes
        for _ in range(2):
            upsert_table.upsert(
                table(spark, "key int, n int", changes.items()), batch_id
            )
        assert_rows(upsert_table.read(), expected.items())
