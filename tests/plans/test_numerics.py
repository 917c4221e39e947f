"""Test numerical and approximate jobs against NumPy results computed on the full table."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.arrays.embeddings import embedding_singular_values
from tablewright.plans.bills import charts
from tablewright.plans.macro.figures import HEADLINE_ITEMS, macro_json_export
from tablewright.plans.macro.growth import VARIABLES, macro_regression_band
from tablewright.plans.purchases.history import approx_monthly_customers
from tablewright.plans.tracks import geometry
from tests.support import assert_rows, collect_rows, read_parquet_rows


def load_pdf(data_dir, name):
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    floats = pdf.select_dtypes("float")
    return pdf.assign(**floats.where(np.isfinite(floats)))


def load_tip_rates(data_dir):
    bills = load_pdf(data_dir, "bills").query("total_bill > tip")
    return bills.assign(rate=bills.tip / (bills.total_bill - bills.tip))


def load_latest_figures(data_dir):
    ordered = load_pdf(data_dir, "macro_quarters").sort_values(
        ["area_id", "yr", "qtr", "vintage"]
    )
    return ordered.drop_duplicates(["area_id", "yr", "qtr"], keep="last")


def load_track_groups(data_dir):
    points = load_pdf(data_dir, "track_points").dropna()
    return points.sort_values(["step_no", "point_id"]).groupby("track_id")


def assert_is_95_percent_interval(low, high, resampled):
    outer_low, inner_low, inner_high, outer_high = np.percentile(
        resampled, [0.5, 6, 94, 99.5], 0
    )
    assert np.all((outer_low <= low) & (low <= inner_low))
    assert np.all((inner_high <= high) & (high <= outer_high))


def test_singular_values(spark, any_data):
    vectors = [
        np.array(row["embedding"], float)
        for row in read_parquet_rows(any_data, "embeddings")
    ]
    raw = np.array(
        [vec for vec in vectors if vec.size == 64 and np.isfinite(vec).all()]
    )
    expected = []
    for name, matrix in {
        "raw": raw,
        "centered": raw - raw.mean(axis=1, keepdims=True),
    }.items():
        values = [
            value for value in np.linalg.svd(matrix, compute_uv=False) if value > 1e-10
        ]
        padded = values + [0.0] * (64 - len(values))
        expected += [
            (name, k, value, len(values)) for k, value in enumerate(padded, start=1)
        ]
    assert_rows(embedding_singular_values(spark, any_data), expected)


def test_tip_density_matches_gaussian_kde(spark, any_data):
    rates = load_tip_rates(any_data).rate.to_numpy()
    bandwidth = rates.std(ddof=1) * len(rates) ** -0.2
    grid = np.linspace(
        rates.min() - np.ptp(rates) / 2, rates.max() + np.ptp(rates) / 2, 1000
    )
    kernels = np.exp(-(((grid[:, None] - rates) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))
    curve = charts.tip_density(spark, any_data).toPandas().sort_values("point_no")
    assert list(curve.point_no) == list(range(1000))
    np.testing.assert_allclose(curve.grid_x, grid, atol=1e-9)
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    np.testing.assert_allclose(curve.density, expected, atol=1e-5 * expected.max())


def test_facet_means(spark, any_data):
    facets = (
        load_tip_rates(any_data)
        .query("rate < 1")
        .groupby(["day_name", "meal", "smoker"])
        .rate
    )
    result = collect_rows(charts.tip_facet_means(spark, any_data))
    expected = [(*facet, len(rates), rates.mean()) for facet, rates in facets]
    assert_rows([row[:5] for row in result], expected)
    rng = np.random.default_rng(0)
    for *facet, n_bills, _, low, high in result:
        rates = facets.get_group(tuple(facet))
        assert rates.min() <= low <= high <= rates.max()
        if n_bills >= 100:
            bootstrap_means = rng.choice(rates, (5_000, n_bills)).mean(axis=1)
            assert_is_95_percent_interval(low, high, bootstrap_means)
    assert_rows(charts.tip_facet_means(spark, any_data), result)


def test_regression_band(spark, any_data):
    figures = load_latest_figures(any_data)
    levels = figures[VARIABLES]
    log_diffs = np.log(levels[levels > 0]).groupby(figures.area_id).diff().dropna()
    x = log_diffs.m1.to_numpy()
    y = log_diffs.unemp.to_numpy()
    grid = np.linspace(x.min(), x.max(), 100)
    band = macro_regression_band(spark, any_data).toPandas().sort_values("point_no")
    assert list(band.n_rows) == [len(x)] * 100
    np.testing.assert_allclose(band.grid_x, grid, atol=1e-12)
    np.testing.assert_allclose(
        band.fitted, np.polyval(np.polyfit(x, y, 1), grid), atol=1e-12
    )
    assert (band.band_low < band.band_high).all()
    if len(x) >= 100:
        sample_indices = np.random.default_rng(0).integers(len(x), size=(4_000, len(x)))
        bootstrap_fits = [
            np.polyval(np.polyfit(x[idx], y[idx], 1), grid) for idx in sample_indices
        ]
        assert_is_95_percent_interval(band.band_low, band.band_high, bootstrap_fits)


def test_track_resampling(spark, any_data):
    expected = []
    for track_id, points in load_track_groups(any_data):
        arc_lengths = np.r_[
            0, np.hypot(np.diff(points.pos_x), np.diff(points.pos_y)).cumsum()
        ]
        distances = np.linspace(0, arc_lengths[-1], 200)
        x, y = (
            np.interp(distances, arc_lengths, points[axis])
            for axis in ("pos_x", "pos_y")
        )
        expected += [(track_id, *sample) for sample in zip(range(200), distances, x, y)]
    assert_rows(geometry.track_resample(spark, any_data), expected)


def test_track_grid_points(spark, any_data):
    result = collect_rows(geometry.track_grid_points(spark, any_data))
    expected = [
        (track_id, i, j, x, y)
        for track_id, points in load_track_groups(any_data)
        for i, y in enumerate(np.linspace(points.pos_y.min(), points.pos_y.max(), 5))
        for j, x in enumerate(np.linspace(points.pos_x.min(), points.pos_x.max(), 5))
    ]
    assert_rows([row[:5] for row in result], expected)

    by_track = np.array(sorted(result)).reshape(-1, 25, 7)
    low = by_track[:, :1, 3:5]
    high = by_track[:, -1:, 3:5]
    sampled = by_track[:, :, 5:]
    assert np.all((low <= sampled) & (sampled <= high))
    has_area = np.all(low < high, axis=(1, 2))
    normalized = ((sampled - low)[has_area] / (high - low)[has_area]).reshape(-1, 2)
    tolerance = 4 / math.sqrt(len(normalized))
    assert normalized.mean() == pytest.approx(0.5, abs=tolerance / math.sqrt(12))
    assert abs(np.corrcoef(normalized.T)[0, 1]) < tolerance
    assert set(
        collect_rows(geometry.track_grid_points(spark, any_data, seed=1))
    ) != set(result)


def test_json_export_preserves_exact_values_in_both_orientations(spark, any_data):
    expected = {}
    for area_id, pdf in load_latest_figures(any_data).groupby("area_id"):
        pdf = (
            pdf[["yr", "qtr", *HEADLINE_ITEMS]].astype(object).where(pdf.notna(), None)
        )
        pdf.index = [f"{year}Q{quarter}" for year, quarter in zip(pdf.yr, pdf.qtr)]
        expected[area_id] = (
            len(pdf),
            pdf.to_dict("records"),
            pdf[HEADLINE_ITEMS].to_dict(),
        )
    result = collect_rows(macro_json_export(spark, any_data))
    assert {
        area: (n, json.loads(a), json.loads(b)) for area, n, a, b in result
    } == expected


def test_approx_distinct_counts_are_within_tolerance(spark, any_data):
    pdf = load_pdf(any_data, "purchases").query("ymd >= 10000000")
    dates = pd.to_datetime(
        pdf.ymd.astype(int).astype(str), format="%Y%m%d", errors="coerce"
    )
    pdf = pdf[dates.notna()]
    by_month = {**dict(list(pdf.groupby(dates.dt.strftime("%Y%m")))), "All": pdf}
    result = collect_rows(approx_monthly_customers(spark, any_data))
    assert_rows(
        [row[:2] for row in result],
        [(month, len(pdf)) for month, pdf in by_month.items()],
    )
    for month, _, n_customers, n_customer_days in result:
        distinct = by_month[month].drop_duplicates(["customer_id", "ymd"])
        assert n_customers == pytest.approx(
            distinct.customer_id.nunique(), rel=0.05, abs=3
        )
        assert n_customer_days == pytest.approx(len(distinct), rel=0.05, abs=3)
