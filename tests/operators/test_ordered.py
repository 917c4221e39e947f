"""Test that order-dependent operators match pandas regardless of block boundaries."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.operators.asof import join_asof, join_nearest
from tablewright.operators.ordering import number_rows, top_k
from tablewright.operators.quantiles import quantiles
from tablewright.operators.ranking import RankSpec, top_k_per_group, with_ranks
from tablewright.operators.series import with_series_columns
from tests.support import NAN, assert_rows, settings, table

SERIES_COLUMNS = {
    "earlier": lambda series: series.shift("v", 2),
    "far_later": lambda series: series.shift("v", -400),
    "step": lambda series: series.difference("v"),
    "change": lambda series: series.percent_change("v"),
    "filled_change": lambda series: series.percent_change("v", fill=True),
    "smooth_step": lambda series: series.rolling_mean(
        series.difference("v"), 5, min_values=2
    ),
    "long_mean": lambda series: series.rolling_mean("v", 100, min_values=60),
    "ewm": lambda series: series.ewm_mean("v", span=2),
    "so_far": lambda series: series.cumulative_sum("v"),
    "overall": lambda series: series.total("v"),
    "row": lambda series: series.row_number(),
    "filled": lambda series: series.fill_forward("v"),
    "filled_twice": lambda series: series.fill_forward("v", limit=2),
    "following": lambda series: series.next_value("v"),
}


@pytest.fixture(scope="module")
def frame():
    """Return skewed series with ties, scattered nulls and a run of nulls spanning many blocks."""
    rng = np.random.default_rng(1)
    keys = rng.choice(5, size=1_500, p=[0.002, 0.8, 0.008, 0.09, 0.1])
    values = rng.integers(1, 40, len(keys)) / 4
    values[rng.random(len(keys)) < 0.2] = np.nan
    values[300:900] = np.nan
    return pd.DataFrame({"id": range(len(keys)), "key": keys, "v": values})


def to_spark_df(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def assert_matches_pandas(result, expected):
    with_nulls = expected.astype(object).where(expected.notna(), None)
    assert_rows(result, with_nulls[result.columns].itertuples(index=False))


def series_columns(series):
    return {name: build_column(series) for name, build_column in SERIES_COLUMNS.items()}


def expected_series_columns(pdf):
    v = pdf.v
    return pdf.assign(
        earlier=v.shift(2),
        far_later=v.shift(-400),
        step=v.diff(),
        change=v / v.shift() - 1,
        filled_change=v.ffill() / v.ffill().shift() - 1,
        smooth_step=v.diff().rolling(5, min_periods=2).mean(),
        long_mean=v.rolling(100, min_periods=60).mean(),
        ewm=v.ewm(span=2).mean(),
        so_far=v.cumsum(),
        overall=v.sum(),
        row=range(1, len(v) + 1),
        filled=v.ffill(),
        filled_twice=v.ffill(limit=2),
        following=v.shift(-1).bfill(),
    )


@pytest.mark.parametrize("short", [False, True])
def test_series_columns_match_pandas(spark, any_layout, frame, short):
    result = with_series_columns(
        to_spark_df(spark, frame), ["key"], ["id"], series_columns, short=short
    )
    expected = pd.concat(
        expected_series_columns(group) for _, group in frame.groupby("key")
    )
    assert_matches_pandas(result, expected)


def test_ungrouped_series_in_descending_order(spark, many_partitions, frame):
    result = with_series_columns(
        to_spark_df(spark, frame), [], [F.desc("id")], series_columns
    )
    assert_matches_pandas(result, expected_series_columns(frame[::-1]))


@pytest.mark.parametrize(
    "name", ["earlier", "smooth_step", "long_mean", "ewm", "filled_twice"]
)
def test_each_window_frame_requests_enough_overlap_in_isolation(
    spark, many_partitions, frame, name
):
    def build_single_column(series):
        return {name: SERIES_COLUMNS[name](series)}

    result = with_series_columns(
        to_spark_df(spark, frame), [], ["id"], build_single_column
    )
    assert_matches_pandas(result, expected_series_columns(frame))


def test_series_columns_handle_null_keys_and_empty_input(spark, many_partitions):
    df = table(spark, "key string, id int", [(None, i) for i in range(30)])
    for input_df, count in [(df, 30), (df.limit(0), 0)]:
        result = with_series_columns(
            input_df, ["key"], ["id"], lambda series: {"row": series.row_number()}
        )
        assert_rows(result, [(None, i, i + 1) for i in range(count)])


def test_ranks_match_pandas(spark, any_layout, frame):
    rank_specs = {
        f"{ties}_{descending}": RankSpec(ties, descending)
        for ties in ("average", "min", "max")
        for descending in (False, True)
    }
    groups = frame.groupby("key").v
    expected = {
        name: groups.rank(spec.ties, not spec.descending)
        for name, spec in rank_specs.items()
    }
    result = with_ranks(to_spark_df(spark, frame), "v", rank_specs, ["key"])
    as_doubles = result.withColumns(
        {name: F.col(name).cast("double") for name in rank_specs}
    )
    assert_matches_pandas(as_doubles, frame.assign(**expected))


@pytest.mark.parametrize("copies", [{None: 1, "a": 300}, {None: 300, "a": 2}, {}])
def test_nan_null_and_signed_zero_rank_consistently_across_group_sizes(
    spark, many_partitions, copies
):
    # Each tuple is (value, count of smaller values, count of smaller or equal values).
    rank_bounds = [(-1.0, 0, 1), (-0.0, 1, 3), (0.0, 1, 3), (NAN, 3, 4)]
    expected = []
    for key, n in copies.items():
        expected += [
            (key, v, n_lt * n + 1, n_le * n) for v, n_lt, n_le in rank_bounds
        ] * n
        expected.append((key, None, None, None))
    df = table(spark, "key string, v double", [row[:2] for row in expected])
    assert_rows(
        with_ranks(df, "v", {"low": RankSpec("min"), "high": RankSpec("max")}, ["key"]),
        expected,
    )


@pytest.mark.parametrize(
    ("few_groups", "tasks"), [(False, "8"), (True, "8"), (True, "201")]
)
def test_quantiles_are_exact(spark, many_partitions, few_groups, tasks):
    rng = np.random.default_rng(2)
    groups = [
        rng.lognormal(size=30_000),
        np.r_[np.zeros(4_000), rng.normal(size=6_001)],
        np.repeat([1.0, 2.0], 2_500),
        rng.normal(size=4_000),
        [3.0, 1.0],
        [7.0],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = table(spark, "key int, v double", [*rows, (0, None), (9, None)]).repartition(7)
    probs = {
        f"q{n}": p for n, p in enumerate([0, 0.0005, 0.2, 1 / 3, 0.5, 0.5001, 0.999, 1])
    }
    expected = [
        (key, *np.quantile(values, list(probs.values())))
        for key, values in enumerate(groups)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert_rows(quantiles(df, "v", probs, ["key"], few_groups=few_groups), expected)


def test_positions_follow_python_indexing(spark, any_layout):
    values = [*range(20), None]
    numbered = number_rows(table(spark, "v int", [(v,) for v in values[::-1]]), ["v"])
    for row_slice in [
        slice(3, 9, 2),
        slice(-4, None),
        slice(None, None, -3),
        slice(9, 3),
        slice(99),
    ]:
        assert_rows(
            numbered.take(row_slice).select("v"), [(v,) for v in values[row_slice]]
        )
    assert_rows(numbered.take(0, -1, slice(1)), [(0, 0), (None, 20)])
    with pytest.raises(IndexError):
        numbered.take(21)
    with pytest.raises(ValueError, match="cannot pair 21 rows with 3"):
        numbered.zip(number_rows(spark.range(3), ["id"]))


@pytest.mark.parametrize("trim_limit", ["1000", "2"])
def test_top_k_matches_pandas(spark, many_partitions, frame, trim_limit):
    df = to_spark_df(spark, frame)
    order_by = [F.desc("v"), "id"]
    ordered = frame.sort_values(["v", "id"], ascending=[False, True])
    ranked = ordered.assign(place=ordered.groupby("key").cumcount() + 1)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trim_limit}):
        assert_matches_pandas(
            top_k_per_group(df, ["key"], order_by, 6), ranked[ranked.place <= 6]
        )
    assert_matches_pandas(
        top_k(df, order_by, 3), ordered.head(3).assign(place=[1, 2, 3])
    )


def test_asof_and_nearest_joins(spark, any_layout):
    rng = np.random.default_rng(3)
    schema = "id int, key int, t int"
    probes, candidates = (
        [(n, *rng.integers([n_keys, 40]).tolist()) for n in range(60)]
        + [(60, None, 5), (61, 1, None)]
        for n_keys in (3, 2)
    )

    def expected_rows(is_eligible, sort_key):
        for probe_id, key, t in probes:
            key_matches = (c for c in candidates if None not in (*c, t) and c[1] == key)
            eligible = [c for c in key_matches if is_eligible(c[2], t)]
            best = min(eligible, key=lambda c, t=t: sort_key(c, t), default=(None,) * 3)
            yield probe_id, key, t, best[0], best[2]

    args = (
        table(spark, schema, probes),
        table(spark, schema, candidates),
        "t",
        "id",
        ["key"],
    )
    assert_rows(
        join_asof(*args), expected_rows(int.__le__, lambda c, _: (-c[2], -c[0]))
    )
    expected_nearest = expected_rows(
        lambda *_: True, lambda c, t: (abs(c[2] - t), c[0])
    )
    assert_rows(join_nearest(*args), expected_nearest)
