"""End-to-end tests that run jobs through the CLI on input files."""

import json

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tablewright.cli import TABLE_JOBS, main
from tablewright.plans.catalog import find_queries
from tests.support import assert_rows, collect_rows, read_parquet_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with a new output directory and return a reader for its output tables."""

    def run_command(*args):
        main([*map(str, args), str(tmp_path / "output")])
        return lambda name: spark.read.parquet(str(tmp_path / "output" / name))

    return run_command


def as_csv(data_dir, name, folder):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    if "route_ports" in arrow_table.column_names:
        routes = [json.dumps(route) for route in arrow_table["route_ports"].to_pylist()]
        arrow_table = arrow_table.drop_columns("route_ports").append_column(
            "route_ports", [routes]
        )
    pyarrow.csv.write_csv(arrow_table, folder / f"{name}.csv")
    return folder / f"{name}.csv"


def as_pandas_csv(data_dir, name, folder):
    """Write a pandas CSV: unnamed index, ``2.0`` in integer columns with nulls, ``[1 2]`` lists."""
    pd.read_parquet(f"{data_dir}/{name}.parquet").to_csv(folder / f"{name}.csv")
    return folder / f"{name}.csv"


def write_feed_files(data_dir, feed, folder):
    (folder / feed).mkdir()
    for record in read_parquet_rows(data_dir, "landed_files"):
        if record["feed"] == feed:
            content = record["raw_bytes"] or (record["body"] or "").encode()
            (folder / feed / f"{record['file_id']:08}").write_bytes(content)
    return folder / feed


@pytest.mark.parametrize(
    ("command", "report", "tables"),
    [
        ("tip-summary", "tip_summary_report", ["tip_summary"]),
        ("index-fit", "stock_index_yearly_fit", ["yearly_fits", "daily_returns"]),
        ("moving-averages", "stock_moving_averages", ["moving_averages"]),
        ("macro-long-format", "macro_long_format", ["long", "wide"]),
        (
            "explore-passengers",
            "passenger_exploration",
            ["summary", "by_age", "correlations", "counts_per_sex", "ports"],
        ),
    ],
)
@pytest.mark.parametrize("write", [as_csv, as_pandas_csv])
def test_csv_input_matches_parquet_results(
    spark, data_dir, tmp_path, run, command, report, tables, write
):
    csv_paths = [write(data_dir, name, tmp_path) for name in TABLE_JOBS[command][1]]
    read_output = run(command, "--format", "csv", *csv_paths)
    assert_rows(
        read_output(tables[0]), collect_rows(find_queries()[report](spark, data_dir))
    )
    assert not any(read_output(name).isEmpty() for name in tables)
    assert all(
        read_output(f"quarantine/{name}").isEmpty() for name in TABLE_JOBS[command][1]
    )


def test_infers_types_and_quarantines_row_with_extra_field(
    spark, data_dir, tmp_path, run, caplog
):
    csv_path = as_csv(data_dir, "bills", tmp_path)
    csv_path.write_text(csv_path.read_text() + "1,1,,5.0,1.0,No,Sun,Lunch,2,surplus\n")
    read_output = run(
        "tip-summary", "--format", "csv", "--infer-types", "--multi-line", csv_path
    )
    expected_df = find_queries()["tip_summary_report"](spark, data_dir)
    assert_rows(read_output("tip_summary"), collect_rows(expected_df))
    assert (
        read_output("quarantine/bills").count() == 1
        and "1 records were rejected" in caplog.text
    )


@pytest.mark.parametrize(
    ("command", "feed", "report", "name"),
    [
        ("movie-genres", "movies", "movie_genre_indicators", "movies"),
        ("bank-closings", "banks", "bank_closings_by_year", "closings_by_year"),
    ],
)
def test_raw_file_input_matches_landing_table_results(
    spark, data_dir, tmp_path, run, command, feed, report, name
):
    read_output = run(command, write_feed_files(data_dir, feed, tmp_path))
    expected_df = find_queries()[report](spark, data_dir).drop("file_id")
    assert_rows(read_output(name).drop("file_id"), collect_rows(expected_df))
    assert not read_output("quarantine").isEmpty()


@pytest.mark.parametrize(
    ("command", "source", "name"),
    [
        ("model-matrix", "credit_records", "vectors"),
        ("cohort-activity", "purchases", "cohort_activity"),
        ("utc-timeline", "readings", "utc_timeline"),
    ],
)
def test_parquet_jobs_write_non_empty_output(data_root, run, command, source, name):
    assert not run(command, data_root / "sf0.001" / f"{source}.parquet")(name).isEmpty()


def test_purchase_analysis_from_log_directory(tmp_path, run):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.txt").write_text(
        " 01 20220101 2 10.0\n1 20220101 2 10.0\nid date qty amt\n"
    )
    (log_dir / "b.txt").write_text("1\t20220203\t1\t6\r\n2 20220203 5 20\r\n")
    read_output = run("purchase-analysis", "--as-of", "2022-02-13", log_dir)
    totals_df = read_output("customer_totals").drop("first_date", "last_date")
    assert_rows(
        totals_df, [(1, 2, 5, 26.0, 0.5, 33, 10, 1), (2, 1, 5, 20.0, 0.5, None, 10, 1)]
    )
    assert_rows(
        read_output("quarantine").drop("file_id"), [(2, "bad_id", "id date qty amt")]
    )
    assert_rows(read_output("rows_per_customer_day"), [(1, 2), (2, 1)])
    assert_rows(read_output("lifetime_counts"), [(33, 1)])
    row_counts = [
        len(pd.read_parquet(table_dir)) for table_dir in (tmp_path / "output").iterdir()
    ]
    assert len(row_counts) == 13 and all(row_counts)


def test_credit_risk_from_gbk_exports(data_root, tmp_path, run):
    export_dir = write_feed_files(data_root / "sf0.1", "credit", tmp_path)
    read_output = run("credit-risk", "--format", "csv", export_dir)
    metrics = read_output("test_metrics").toPandas()
    assert len(metrics) == 7 and metrics.auc.median() > 0.58


def test_runs_streaming_job_and_report_by_name(spark, data_dir, tmp_path, run, capsys):
    purchases_df = spark.read.parquet(f"{data_dir}/purchases.parquet")
    purchases_df.write.parquet(str(tmp_path / "arrivals"))
    run("stream-customer-counts", tmp_path / "arrivals")
    assert "|customer_id|n_rows|" in capsys.readouterr().out
    assert (
        run("report", "largest_purchase_days", data_dir)(
            "largest_purchase_days"
        ).count()
        == 5
    )
    with pytest.raises(SystemExit, match="no report"):
        run("report", "unknown", data_dir)


def test_lists_every_report_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(find_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_rejects_schema_mismatch_and_reused_output_directory(data_dir, tmp_path, run):
    with pytest.raises(SystemExit, match="`tip`"):
        run("tip-summary", f"{data_dir}/purchases.parquet")
    with pytest.raises(SystemExit, match="`tip`"):
        run(
            "tip-summary", "--format", "csv", as_csv(data_dir, "index_closes", tmp_path)
        )
    run("tip-summary", f"{data_dir}/bills.parquet")
    with pytest.raises(SystemExit, match="new output folder"):
        run("tip-summary", f"{data_dir}/bills.parquet")
