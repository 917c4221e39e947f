"""Test that samples have exact sizes, contain only source rows and depend on the seed."""

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.bills import samples
from tests.support import collect_rows, read_parquet_rows


def load_bill_venues(data_dir):
    return {
        bill["bill_id"]: bill["venue_id"]
        for bill in read_parquet_rows(data_dir, "bills")
    }


def test_shuffle_is_a_permutation(spark, any_data):
    bills = load_bill_venues(any_data)
    rows = collect_rows(samples.bill_shuffle(spark, any_data))
    ids, venues, positions = zip(*rows)
    assert dict(zip(ids, venues)) == bills
    assert sorted(positions) == list(range(len(bills)))
    assert abs(np.corrcoef(ids, positions)[0, 1]) < 4 / math.sqrt(len(bills))
    assert set(collect_rows(samples.bill_shuffle(spark, any_data, seed=1))) != set(rows)


def test_sampling_with_and_without_replacement(spark, any_data):
    bills = load_bill_venues(any_data)
    rows = sorted(collect_rows(samples.bill_sample(spark, any_data)))
    sizes = {"with": 2 * len(bills), "without": math.ceil(len(bills) / 10)}
    assert [row[:2] for row in rows] == [
        (mode, n) for mode in sizes for n in range(sizes[mode])
    ]
    assert all(bills[bill_id] == venue_id for *_, bill_id, venue_id in rows)
    n_unique = Counter(mode for mode, _ in {(row[0], row[2]) for row in rows})
    assert n_unique["without"] == sizes["without"]
    assert n_unique["with"] / len(bills) == pytest.approx(
        1 - math.exp(-2), abs=len(bills) ** -0.5
    )


def test_stratified_sample_takes_up_to_two_bills_per_venue(spark, any_data):
    bills = load_bill_venues(any_data)
    rows = collect_rows(samples.bill_sample_per_venue(spark, any_data))
    sizes = Counter(bills.values())
    expected = [
        (venue, draw, n) for venue, n in sizes.items() for draw in range(min(n, 2))
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({row[3] for row in rows}) == len(rows)
    assert all(bills[row[3]] == row[0] for row in rows)


def test_normal_draws_use_venue_mean_and_stddev(spark, any_data):
    bills = (
        pd.read_parquet(f"{any_data}/bills.parquet").set_index("bill_id").sort_index()
    )
    bills = bills[np.isfinite(bills.total_bill)]
    draws = (
        samples.bill_normal_draws(spark, any_data)
        .toPandas()
        .set_index("bill_id")
        .sort_index()
    )
    by_venue = bills.groupby("venue_id").total_bill
    tolerance = 1 / math.sqrt(len(bills))
    expected = (
        by_venue.transform("mean") + by_venue.transform("std").fillna(0) * draws.z
    )
    np.testing.assert_allclose(draws.drawn_amount, expected, atol=1e-9)
    cdf_values = np.sort(draws.z.map(NormalDist().cdf))
    assert np.abs(cdf_values - np.linspace(0, 1, len(bills))).max() < 2.5 * tolerance
    reseeded = (
        samples.bill_normal_draws(spark, any_data, seed=1)
        .toPandas()
        .set_index("bill_id")
    )
    for other in (bills.total_bill, draws.z.shift(), reseeded.z):
        assert abs(draws.z.corr(other)) < 5 * tolerance
