"""Tests for results with no exact SQL reference: approximation error bounds and statistical significance."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from breachlake.operators import correlation, profile
from breachlake.operators.frames import create_literal_table
from breachlake.plans.exploration.discovery import discovery_downtime_pearson
from tests.comparison import run_reference_query, records


def assert_near_quantile(estimate, values, probability):
    values = np.array([value for value in values if value is not None])
    if not len(values):
        assert estimate is None
        return
    assert (values < estimate).sum() <= (probability + 0.001) * len(values)
    assert (values > estimate).sum() <= (1 - probability + 0.001) * len(values)


def two_sided_p_value(t, dof):
    """Compute the two-sided p-value by numerically integrating Student's t density."""
    x = np.linspace(0, abs(t), 200_001)
    normalization = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 1 - 2 * np.trapezoid(
        normalization * (1 + x * x / dof) ** (-(dof + 1) / 2), x
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_estimates_stay_within_tolerance_when_full_sketches_are_merged(spark):
    df = spark.range(400_000, numPartitions=16).select(
        (col("id") * 7919 % 400_000).cast("double").alias("x")
    )
    assert profile.approximate_profile(
        df, ["x"]
    ).first().distinct_estimate == pytest.approx(400_000, rel=0.05)
    quartiles = (
        profile.approximate_quartiles(df, ["x"]).select("q1", "median", "q3").first()
    )
    assert list(quartiles) == pytest.approx([100_000, 200_000, 300_000], abs=400)


def test_pearson_matches_numpy_and_t_distribution(spark, source_dir):
    incidents = run_reference_query("delay_and_downtime", source_dir)
    points = [(row["dias_ate_descoberta"], row["downtime_hours"]) for row in incidents]
    r = np.corrcoef(np.array(points).T)[0, 1]
    t = r * math.sqrt((len(points) - 2) / (1 - r * r))
    expected = (len(points), r, t, round(two_sided_p_value(t, len(points) - 2), 4))
    assert tuple(
        discovery_downtime_pearson(spark, source_dir).first()
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, None, None, None)),
        ([(1.0, 2.0), (2.0, 5.0), (3.0, None)], (2, None, None, None)),
        ([(float(x), 0.1) for x in range(30)], (30, None, None, None)),
        ([(x / 7, -0.3 * x) for x in range(30)], (30, -1.0, None, 0.0)),
    ],
)
def test_pearson_handles_undefined_and_perfect_correlation(spark, points, expected):
    df = create_literal_table(spark, points, "a double, b double")
    assert tuple(correlation.pearson_test(df, "a", "b").first()) == expected


def test_pairwise_correlations_include_pairs_without_complete_observations(spark):
    df = create_literal_table(
        spark, [(1.0, None, 2.0), (2.0, None, 4.0)], "a double, b double, c double"
    )
    rows = correlation.pairwise_correlations(df, df.columns).collect()
    assert sorted(map(tuple, rows)) == [
        ("b", "a", 0, None),
        ("c", "a", 2, 1.0),
        ("c", "b", 0, None),
    ]


def test_trend_line_is_empty_for_constant_x(spark):
    assert correlation.trend_line(
        create_literal_table(spark, [(1, 2), (1, 3)], "a int, b int"), "a", "b", 200
    ).isEmpty()
