"""Test the side outputs that jobs write, and that reruns are idempotent."""

import pandas as pd
from pyspark.sql import functions as F

from tablewright.plans.bills.charts import run_tip_boxes
from tablewright.plans.bills.cleaning import run_bill_deduplication
from tablewright.plans.bills.rates import load_bills
from tablewright.plans.macro.revisions import macro_patch_revisions, upsert_vintages
from tablewright.plans.passengers.encoding import run_category_encoding
from tablewright.plans.passengers.routes import select_routes
from tablewright.plans.purchases.history import run_purchase_days
from tablewright.plans.purchases.log import (
    load_lines,
    purchase_log_ingest,
    run_log_ingest,
)
from tablewright.sources.store import TableStore
from tablewright.sources.tables import load_table
from tests.support import assert_rows, collect_rows, table


def read_output(output, name):
    return pd.read_parquet(output.path(name))


def test_every_purchase_is_aggregated_or_quarantined(spark, awkward_dir, output):
    purchases = load_table(spark, awkward_dir, "purchases")
    run_purchase_days(purchases, output)
    quarantine = read_output(output, "quarantine")
    assert list(quarantine) == purchases.columns and len(quarantine) > 0
    assert (
        read_output(output, "customer_days").n_rows.sum() + len(quarantine)
        == purchases.count()
    )


def test_log_ingest_is_incremental_and_idempotent(spark, awkward_dir, output):
    lines_df = load_lines(spark, awkward_dir)
    for batch_df in (lines_df.where("file_id = 1"), lines_df, lines_df):
        summary_df = run_log_ingest(batch_df, output)
    assert_rows(summary_df, collect_rows(purchase_log_ingest(spark, awkward_dir)))
    status_by_line = read_output(output, "quarantine").set_index("line_text").verdict
    assert status_by_line["8 20230229 1 2.5"] == "bad_date"


def test_vintage_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    figures = load_table(spark, awkward_dir, "macro_quarters")
    store = TableStore(spark, tmp_path)
    for vintage in (1, 3, 2, 2, 1):
        merged_df = upsert_vintages(
            store, "figures", figures.where(F.col("vintage") == vintage)
        )
    assert_rows(merged_df, collect_rows(macro_patch_revisions(spark, awkward_dir)))


def test_writes_deduplicated_bills(spark, awkward_dir, output):
    flags = run_bill_deduplication(
        load_table(spark, awkward_dir, "bills"), output
    ).toPandas()
    assert flags.is_repeat.any()
    assert sorted(read_output(output, "bills").bill_id) == sorted(
        flags.bill_id[~flags.is_repeat]
    )
    assert list(read_output(output, "venue_day_key").is_unique) == [False]


def test_writes_box_plot_outliers(spark, data_dir, output):
    box_stats = (
        run_tip_boxes(load_bills(spark, data_dir), output)
        .toPandas()
        .set_index("day_name")
    )
    expected_counts = box_stats.n_low + box_stats.n_high
    outlier_counts = read_output(output, "outlying_bills").day_name.value_counts()
    assert outlier_counts.to_dict() == expected_counts[expected_counts > 0].to_dict()


def test_saved_lookup_table_decodes_port_codes(spark, awkward_dir, output):
    passengers = load_table(spark, awkward_dir, "passengers")
    codes = collect_rows(
        run_category_encoding(passengers, output).select("passenger_id", "port_code")
    )
    port_by_code = dict(read_output(output, "port_codes").to_numpy())
    decoded = [(passenger_id, port_by_code.get(code)) for passenger_id, code in codes]
    assert_rows(passengers.select("passenger_id", "embarked"), decoded)


def test_select_routes_filters_by_custom_port_sets_and_code_sum(spark):
    routes = [(1, [5, None, 4]), (2, [5, 3]), (3, [4, 4, 1])]
    passengers = table(spark, "passenger_id long, route_ports array<int>", routes)
    assert_rows(select_routes(passengers, [[5, 6]], code_sum=9), [(1, [5, 4], 2)])
