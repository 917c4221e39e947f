"""Test jobs on small inputs against hand-computed results, covering ties, nulls and types."""

import math
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.plans.catalog import find_queries
from tablewright.plans.credit.encoding import (
    encode_with_saved,
    run_category_trim,
    run_model_matrix,
)
from tablewright.sources.tables import SCHEMAS
from tests.support import INF, NAN, make_arrow_table, assert_rows, recorded_plans, table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on one input table. Omitted schema columns are null."""

    def run_job(job_name, name, columns, rows):
        if name in SCHEMAS:
            fields = StructType.fromDDL(SCHEMAS[name]).names
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            columns, rows = SCHEMAS[name], [
                [row.get(field) for field in fields] for row in records
            ]
        pq.write_table(make_arrow_table(columns, rows), tmp_path / f"{name}.parquet")
        return find_queries()[job_name](spark, str(tmp_path))

    return run_job


def assert_table(result, schema, rows):
    dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    assert result.dtypes == dtypes
    assert_rows(result, rows)


def test_peer_correlation_uses_overlapping_dates_and_latest_quotes(run):
    closes = {"B": [100, 110, 99, 198], "a": [10, 9, 9.9, NAN], "flat": [5, 5, 5, 5]}
    quotes = [
        (name, day, px, 1)
        for name in closes
        for day, px in enumerate(closes[name], start=1)
    ]
    quotes = [("B", 2, 7, 1), *quotes, ("alone", 1, 1, None), ("alone", 2, 2, None)]
    rows = [
        (n, name, date(2022, 3, day), *rest)
        for n, (name, day, *rest) in enumerate(quotes)
    ]
    columns = "quote_id ticker trade_date close_px peer_group"
    assert_table(
        run("stock_peer_correlation", "stock_closes", columns, rows),
        "peer_group long, yr int, ticker_a string, ticker_b string, n_days long,"
        " correlation double",
        [
            (1, 2022, "B", "a", 2, -1.0),
            (1, 2022, "B", "flat", 3, None),
            (1, 2022, "a", "flat", 2, None),
        ],
    )


def test_peer_correlation_matches_exact_dates_and_excludes_null_tickers(run):
    days = [
        date(2021, 11, 30),
        date(2021, 12, 31),
        date(2022, 1, 31),
        date(2022, 3, 31),
    ]
    closes = {"a": [8, 4, 8, 2], "b": [1, 2, 1, 4], None: [1, 2, 3, 4]}
    quotes = [
        (name, day, px, 1) for name in closes for day, px in zip(days, closes[name])
    ]
    quotes += [("may", date(2022, 5, 30), 1, 1), ("may", date(2022, 5, 31), 2, 1)]
    rows = [(n, *quote) for n, quote in enumerate(quotes)] * 2
    columns = "quote_id ticker trade_date close_px peer_group"
    assert_rows(
        run("stock_peer_correlation", "stock_closes", columns, rows),
        [(1, 2021, "a", "b", 1, None), (1, 2022, "a", "b", 2, -1.0)],
    )
    assert_rows(run("stock_peer_correlation", "stock_closes", columns, []), [])


def test_peer_correlation_joins_by_year_not_month(spark, run):
    quotes = [
        (name, date(2022, month, 1), month, 1)
        for name in "abc"
        for month in range(1, 13)
    ]
    rows = [(n, *quote) for n, quote in enumerate(quotes)]
    columns = "quote_id ticker trade_date close_px peer_group"
    pairs_df = run("stock_peer_correlation", "stock_closes", columns, rows)
    with recorded_plans(spark) as plans:
        assert_rows(pairs_df, [(1, 2022, a, b, 11, 1.0) for a, b in ("ab", "ac", "bc")])
    assert max(map(float, re.findall(r"rowCount=([\d.E+]+)", "".join(plans)))) == 3


def test_peak_patches_sum_duplicates_and_do_not_match_null_keys(run, any_layout):
    def make_patch(values):
        return [values.get(index, 0.0) for index in range(25)]

    rows = [(1, "a", 0, 0, 2.0)] * 2 + [(1, "a", 0, 1, 4.0), (1, "a", 1, 1, NAN)]
    rows += [(1, "a", None, 0, 9.0), (1, "a", 2, None, 9.0), (1, "a", 2, 2, -1.0)]
    rows += [(1, None, 0, 3, 5.0), (None, "a", 0, 4, 5.0), (1, "a", 0, 2**63 - 1, 1.0)]
    columns = "matrix_id side i j v"
    assert_table(
        run("matrix_peak_patches", "matrix_cells", columns, rows),
        "matrix_id long, side string, i long, peak_j long, patch array<double>",
        [
            (1, "a", 0, 0, make_patch({12: 4.0, 13: 4.0, 24: -1.0})),
            (1, None, 0, 3, make_patch({})),
            (None, "a", 0, 4, make_patch({})),
        ],
    )
    assert_rows(run("matrix_peak_patches", "matrix_cells", columns, []), [])


def test_bill_scores_keep_duplicate_ids_and_group_null_venues(run, any_layout):
    rows = [(1, 7, 10.0), (1, 7, 10.0), (2, 7, 40.0), (3, None, 20.0), (4, None, 20.0)]
    rows += [(5, 8, 50.0), (6, 7, None), (7, 7, NAN), (8, 7, INF), (9, 9, 0.0)]
    columns = "bill_id venue_id total_bill"
    stddev = math.sqrt(300)
    assert_table(
        run("venue_bill_scores", "bills", columns, rows),
        "bill_id long, venue_id long, venue_mean double, demeaned double, zscore double,"
        " venue_rank double, scaled double",
        [
            *[(1, 7, 20.0, -10.0, -10 / stddev, 2.5, 0.0)] * 2,
            (2, 7, 20.0, 20.0, 20 / stddev, 1.0, 0.75),
            (3, None, 20.0, 0.0, None, 1.5, 0.25),
            (4, None, 20.0, 0.0, None, 1.5, 0.25),
            (5, 8, 50.0, 0.0, None, 1.0, 1.0),
        ],
    )
    assert_rows(run("venue_bill_scores", "bills", columns, []), [])


def test_bill_scores_shuffle_once_before_adding_score_columns(spark, run):
    rows = [(n, n % 3, n + 1.0) for n in range(30)]
    with recorded_plans(spark) as plans:
        run("venue_bill_scores", "bills", "bill_id venue_id total_bill", rows).collect()
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(bill_id.*)\]", "".join(plans)
    )
    columns = [
        re.sub(r"#\d+L?", "", shuffle_input) for shuffle_input in set(shuffle_inputs)
    ]
    assert columns == ["bill_id, venue_id, total_bill"]


def test_top_customers_include_ties_and_skip_months_without_net_sales(run):
    rows = [(1, 20220105, 2), (1, 20220105, 2), (2, 20220131, 4), (3, 20220110, None)]
    rows += [(1, 20220201, 1), (2, 20220230, 9), (2, 20220301, 1), (3, 20220302, -1)]
    assert_table(
        run("monthly_top_customers", "purchases", "customer_id ymd qty", rows),
        "yearmonth string, customer_id long, qty_sum long, qty_share double, months_led long",
        [("202201", 1, 4, 0.5, 2), ("202201", 2, 4, 0.5, 1), ("202202", 1, 1, 1.0, 2)],
    )


def test_cohort_activity_covers_twenty_days_including_inactive_days(run):
    rows = [(1, 20220101, 1, 2.0), (1, 20220101, 1, NAN), (2, 20220101, None, 1.0)]
    rows += [(1, 20220120, -1, -2.0), (1, 20220121, 5, 5.0), (3, 0, 9, 9.0)]
    result = run(
        "customer_cohort_activity", "purchases", "customer_id ymd qty amt", rows
    )
    jan_1, jan_20, jan_21 = (date(2022, 1, day) for day in (1, 20, 21))
    assert result.count() == 3 * 20
    assert_table(
        result.filter("n_active > 0"),
        "cohort_kind string, cohort_date date, day_no int, cal_date date, n_customers long,"
        " n_active long, qty long, amt double",
        [
            ("first", jan_1, 0, jan_1, 2, 2, 2, 3.0),
            ("first", jan_1, 19, jan_20, 2, 1, -1, -2.0),
            ("last", jan_1, 19, jan_1, 1, 1, 0, 1.0),
            ("last", jan_21, 18, jan_20, 1, 1, -1, -2.0),
            ("last", jan_21, 19, jan_21, 1, 1, 5, 5.0),
        ],
    )


def test_age_ranks_handle_ties_and_sort_nulls_last(run):
    rows = [(4, 30.0), (3, NAN), (2, 30.0), (1, None), (5, 7.0)]
    assert_table(
        run("passenger_age_ranks", "passengers", "passenger_id age", rows),
        "passenger_id long, age double, sort_pos long, rank_first long, rank_average double,"
        " rank_desc_max long",
        [
            (5, 7.0, 0, 1, 1.0, 3),
            (2, 30.0, 1, 2, 2.5, 2),
            (4, 30.0, 2, 3, 2.5, 2),
            (1, None, 3, None, None, None),
            (3, None, 4, None, None, None),
        ],
    )


def test_utc_timeline_aligns_time_zones_across_dst_transition(run):
    def ts(hour, minute):
        return datetime(2023, 10, 29, hour, minute)

    london, berlin = "Europe/London", "Europe/Berlin"
    rows = [
        (1, ts(1, 30), london, 1.0),
        (1, ts(1, 30), london, 1.0),
        (2, ts(2, 34), berlin, 2.0),
    ]
    rows += [
        (3, ts(2, 40), berlin, 4.0),
        (4, ts(9, 0), "UTC", INF),
        (5, ts(9, 0), "CET", 1.0),
    ]
    assert_table(
        run(
            "readings_utc_timeline",
            "readings",
            "reading_id read_at tz_name reading",
            rows,
        ),
        "tz_name string, utc_start timestamp_ntz, n_values long, total double, all_zones double,"
        " plus_london double",
        [
            (london, ts(0, 30), 1, 1.0, 3.0, 2.0),
            (berlin, ts(0, 30), 1, 2.0, 3.0, 3.0),
            (london, ts(0, 35), 0, None, None, None),
            (berlin, ts(0, 35), 0, None, None, None),
            (london, ts(0, 40), 0, None, 4.0, None),
            (berlin, ts(0, 40), 1, 4.0, 4.0, None),
        ],
    )


def test_period_offsets_start_at_earliest_period_of_same_frequency(run):
    texts = [" 2023-q3", "2021Q4", "2024-2", "2023Q5"]
    result = run(
        "booking_period_parse", "booking_notes", "note_id period_text", enumerate(texts)
    )
    q3 = (date(2023, 7, 1), date(2023, 9, 30))
    q4 = (date(2021, 10, 1), date(2021, 12, 31))
    assert_table(
        result,
        "note_id long, period_kind string, period_name string, first_month string,"
        " last_month string, first_day date, last_day date, plus5_name string, periods_since int",
        [
            (0, "quarter", "2023Q3", "2023-07", "2023-09", *q3, "2024Q4", 7),
            (1, "quarter", "2021Q4", "2021-10", "2021-12", *q4, "2023Q1", 0),
            (
                2,
                "month",
                *["2024-02"] * 3,
                date(2024, 2, 1),
                date(2024, 2, 29),
                "2024-07",
                0,
            ),
            (3, *[None] * 8),
        ],
    )


def test_note_dates_extract_first_valid_date(run):
    notes = ["ref 45-67-89, sails 3/5/23, back 9 June 2023", "may call back", None]
    assert_table(
        run(
            "booking_note_dates", "booking_notes", "note_id note_text", enumerate(notes)
        ),
        "note_id long, noted_at timestamp_ntz, noted_at_day_first timestamp_ntz",
        [
            (0, datetime(2023, 3, 5), datetime(2023, 5, 3)),
            (1, None, None),
            (2, None, None),
        ],
    )


def test_top_bills_per_venue_break_ties_by_id(run):
    rows = [(2**60 + n, 1, 10.0, 1.0 if n else 8.0) for n in range(7)] + [
        (9, 2, 0.0, 1.0)
    ]
    top_rows = [
        ("top", 1, row_no, 2**60 + n, None, 0.1)
        for row_no, n in enumerate([3, 4, 5, 6])
    ]
    statistics = {"min": 0.1, "max": 0.8, "count": 7.0, "mean": 0.2}
    assert_table(
        run("venue_table_functions", "bills", "bill_id venue_id total_bill tip", rows),
        "function_name string, venue_id long, row_no int, bill_id long, stat_name string,"
        " result double",
        [
            *top_rows,
            ("top", 1, 4, 2**60, None, 0.8),
            *(
                ("stats", 1, n, None, *entry)
                for n, entry in enumerate(statistics.items())
            ),
        ],
    )


def test_dense_rows_keep_chunks_whose_cells_sum_to_zero(run):
    rows = [
        (1, "a", 5, j, v) for j, v in [(63, 2.0), (64, 1.0), (64, -1.0), (200, NAN)]
    ]
    assert_table(
        run("matrix_dense_rows", "matrix_cells", "matrix_id side i j v", rows),
        "matrix_id long, side string, i long, piece_no long, n_cells int, elements array<double>",
        [(1, "a", 5, 0, 1, [0.0] * 63 + [2.0]), (1, "a", 5, 1, 1, [0.0] * 64)],
    )


def test_cauchy_matrix_is_null_on_division_by_zero(run):
    rows = [(1, [1.0, 0.5]), (2, [1.0, None]), (3, [])]
    assert_table(
        run(
            "embedding_cauchy_matrices",
            "embeddings",
            "vec_id long, embedding array<float>",
            rows,
        ),
        "vec_id long, i int, cauchy array<double>, outer_product array<double>",
        [(1, 0, [-2.0, None], [1.5, 1.0]), (1, 1, [-1.0, -2.0], [0.75, 0.5])],
    )


def test_model_matrix_encoding_is_fitted_on_labelled_rows_and_saved(
    spark, output, any_layout
):
    schema = (
        "custid long, status int, age long, form_version long, job_type string,"
        " last_query_day string, legacy_score double, remark string, savings double"
    )
    rows = [
        (1, 0, 30, 3, "", "1970-01-03", 1.0, "a", 0.0),
        (2, 1, None, 3, "null", "1970-01-05", 2.0, "b", 6.0),
        (3, 1, 40, 3, None, "1970-01-10", NAN, "c", INF),
        (4, 0, 40, None, "B", "1970-02-30", None, "d", 3.0),
        (5, None, 50, 4, "unseen", "1970-1-1", 3.0, "e", 99.0),
    ]
    records_df = table(spark, schema, rows)
    # Feature order: age, one-hot job_type ("", "B", "null"), last_query_day, savings.
    expected = [
        (1, 0, 6, [0, 1, 4], [30.0, 1.0, 2.0]),
        (2, 1, 6, [3, 4, 5], [1.0, 4.0, 6.0]),
        (3, 1, 6, [0, 3, 4, 5], [40.0, 1.0, 9.0, 3.0]),
        (4, 0, 6, [0, 2, 4, 5], [40.0, 1.0, 5.0, 3.0]),
        (5, None, 6, [0, 4, 5], [50.0, 5.0, 99.0]),
    ]
    columns = "custid long, status int, n_columns int, positions array<int>, entries array<double>"
    assert_table(
        run_model_matrix(records_df, output, irrelevant=["remark"]), columns, expected
    )
    assert_rows(
        encode_with_saved(records_df.filter("custid = 5"), output), expected[4:]
    )
    drop_reasons = {
        "remark": "irrelevant",
        "form_version": "constant",
        "legacy_score": "sparse",
    }
    assert_rows(
        spark.read.parquet(output.path("dropped_features")), drop_reasons.items()
    )


def test_category_trim_reindexes_codes_in_original_order(spark, output):
    rows = [(1, "b", "x"), (2, "a", "x"), (3, "B", None), (4, "b", None)]
    records_df = table(spark, "custid long, bank string, job string", rows)
    assert_table(
        run_category_trim(records_df, F.col("custid") > 2, output),
        "feature string, old_code long, category string, n_selected long, new_code long",
        [
            ("bank", 0, "B", 1, 0),
            ("bank", 1, "a", 0, None),
            ("bank", 2, "b", 1, 1),
            ("job", 0, "x", 0, None),
        ],
    )
    assert_rows(spark.read.parquet(output.path("selected")), [(3, 0, -1), (4, 1, -1)])
