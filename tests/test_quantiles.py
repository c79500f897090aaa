"""Tests for exact per-column and per-group quantiles, using NumPy as the reference."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from breachlake.operators import distributions, quantiles
from breachlake.operators.frames import create_literal_table
from tests.comparison import assert_same_rows, records

FRACTIONS = (0.0, 0.25, 0.5, 0.75, 1.0)


def make_edge_case_columns(num_rows=401):
    rng = random.Random(1)
    return {
        "heavy_tail": [
            rng.choice((-1, 1, 1)) * rng.lognormvariate(0, 30) for _ in range(num_rows)
        ],
        "last_bits": [
            1e9 + rng.randrange(300) * math.ulp(1e9) for _ in range(num_rows)
        ],
        "mostly_one_value": [
            rng.choice((7.0, 7.0, rng.uniform(6.99, 7.01))) for _ in range(num_rows)
        ],
        "half_missing": [
            rng.choice((None, math.nan, rng.random(), rng.choice((0.0, -0.0))))
            for _ in range(num_rows)
        ],
    }


def columns_to_df(spark, columns):
    return create_literal_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def present(values):
    return [value for value in values if value is not None and not math.isnan(value)]


def test_column_quantiles_are_exact(spark, either_scale):
    columns = make_edge_case_columns()
    actual = quantiles.compute_column_quantiles(
        columns_to_df(spark, columns), list(columns), FRACTIONS
    )
    for name, values in columns.items():
        assert [actual[name].quantile(q) for q in FRACTIONS] == pytest.approx(
            list(np.quantile(present(values), FRACTIONS)), rel=1e-15, abs=0
        )


def test_quantiles_after_clipping_and_imputation_need_no_rescan(spark):
    rng = random.Random(2)
    values = [rng.gauss(100, 1) if rng.random() < 0.8 else None for _ in range(3000)]
    order_stats = quantiles.compute_column_quantiles(
        columns_to_df(spark, {"x": values}), ["x"], FRACTIONS, fillable=True
    )["x"]
    transformed = [
        100.2 if value is None else min(max(value, 98.5), 101.5) for value in values
    ]
    actual = [
        order_stats.clipped(98.5, 101.5).filled(100.2).quantile(q) for q in FRACTIONS
    ]
    assert actual == pytest.approx(list(np.quantile(transformed, FRACTIONS)), rel=1e-15)


def test_median_is_none_when_all_values_are_missing(spark):
    df = columns_to_df(spark, {"empty": [None, math.nan], "even": [1.0, 4.0]})
    assert quantiles.compute_medians(df, df.columns) == {"empty": None, "even": 2.5}


def test_inaccurate_median_estimate_is_corrected(spark):
    df = columns_to_df(
        spark,
        {
            "right": [1.0, 2.0, 2.0, 9.0],
            "near": [1.0, 2.0, 3.0, 9.0],
            "none": [None] * 4,
        },
    )
    estimates = {"right": 2.0, "near": 2.0, "none": None}
    assert quantiles.compute_medians_from_estimates(df, estimates) == {
        "right": 2.0,
        "near": 2.5,
        "none": None,
    }


def test_bins_are_balanced_and_independent_of_partitioning(spark):
    values = [1000 + math.sqrt(i) / 100 for i in range(2000)]
    df = columns_to_df(spark, {"x": values})
    thresholds = quantiles.compute_bin_thresholds(df, ["x"], 10)["x"]
    assert (
        thresholds
        == quantiles.compute_bin_thresholds(df.repartition(5), ["x"], 10)["x"]
    )
    assert len(thresholds) < 20
    assert np.bincount(np.searchsorted(thresholds, values)).max() <= 200


@pytest.fixture(scope="module")
def skewed_rows():
    """Generate grouped rows that include a hot key, a null key, a single-row group and an all-null group."""
    rng = random.Random(3)
    groups = rng.choices(["hot", None, "a", "b", "c"], [12, 3, 1, 1, 1], k=400)
    rows = [
        (group, rng.choice((None, 5.0, rng.expovariate(0.1), rng.gauss(0, 3))))
        for group in groups
    ]
    return [*rows, ("single", 2.0), ("valueless", None)]


def values_by_group(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


def test_group_summaries(spark, skewed_rows, either_scale):
    expected = [
        {
            "g": group,
            "num_rows": len(values),
            "x_count": len(present(values)),
            "x_sum": math.fsum(present(values)) if present(values) else None,
            "x_median": float(np.median(present(values))) if present(values) else None,
        }
        for group, values in values_by_group(skewed_rows).items()
    ]
    df = create_literal_table(spark, skewed_rows, "g string, x double")
    assert_same_rows(
        distributions.group_summaries(df, ["g"], {"x": "x"}, x_sum="x"), expected
    )


def test_box_statistics_and_outliers(spark, skewed_rows, either_scale):
    expected_stats, expected_outliers = [], []
    for group, values in values_by_group(
        row for row in skewed_rows if None not in row
    ).items():
        q1, median, q3 = map(float, np.quantile(values, [0.25, 0.5, 0.75]))
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        whiskers = {"whisker_low": min(q1, *inliers), "whisker_high": max(q3, *inliers)}
        counts = {"n": len(values), "outliers": len(values) - len(inliers)}
        expected_stats.append(
            {"g": group, "q1": q1, "median": median, "q3": q3, **whiskers, **counts}
        )
        expected_outliers += [
            {"g": group, "x": value} for value in values if value not in inliers
        ]
    df = create_literal_table(spark, skewed_rows, "g string, x double")
    assert_same_rows(distributions.box_statistics(df, "g", "x"), expected_stats)
    assert_same_rows(
        distributions.outlier_rows(df, "g", "x", row_id="x").select("g", "x"),
        expected_outliers,
    )


def test_cumulative_distribution_assigns_consecutive_positions_to_ties(
    spark, skewed_rows, either_scale
):
    expected = [
        {
            "g": group,
            "sorted_position": rank + 1,
            "x": value,
            "cumulative_share": rank / max(len(values) - 1, 1),
        }
        for group, values in values_by_group(
            row for row in skewed_rows if row[1] is not None
        ).items()
        for rank, value in enumerate(sorted(values))
    ]
    df = create_literal_table(spark, skewed_rows, "g string, x double")
    assert_same_rows(distributions.cumulative_distribution(df, "g", "x"), expected)


def test_histograms_match_numpy_including_constant_group(
    spark, skewed_rows, either_scale
):
    actual = records(
        distributions.histogram(
            create_literal_table(spark, skewed_rows, "g string, x double"), "g", "x", 20
        )
    )
    expected = []
    for group, values in values_by_group(
        row for row in skewed_rows if None not in row
    ).items():
        counts, edges = (array.tolist() for array in np.histogram(values, 20))
        expected += [
            {
                "g": group,
                "bin": bin_index,
                "bin_low": edges[bin_index],
                "bin_high": edges[bin_index + 1],
                "n": count,
            }
            for bin_index, count in enumerate(counts)
        ]
    assert_same_rows(actual, expected)
