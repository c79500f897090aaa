"""Tests for preprocessing and decision trees, using a brute-force reference tree and tree invariants."""

import random
from hashlib import md5

import pytest
from breachlake.operators import one_hot
from breachlake.operators.frames import create_literal_table
from breachlake.operators.preprocessing import Recipe, fit_preprocessors
from breachlake.operators.split import part
from breachlake.plans.gold.recipes import (
    BASELINE_RECIPE,
    GOLD_RECIPE,
    build_incidents_with_split,
)
from breachlake.plans.gold.steps import baseline_feature_table, one_hot_encoding
from tests.comparison import assert_same_rows, run_reference_query, records


def test_preprocessing_handles_ties_constants_and_unseen_categories(spark):
    schema = "kind string, flat double, unknown double, listed boolean"
    train_df = create_literal_table(
        spark,
        [("b", 5.0, None, True), ("B", 5.0, None, False), (None, 5.0, None, None)],
        schema,
    )
    fitted = Recipe(
        nominals=["kind"], numbers=["flat", "unknown"], scaled=True, booleans=["listed"]
    ).fit(train_df)
    expected_names = ["kind_B", "kind_b", "kind_missing", "flat", "unknown", "listed"]
    assert sorted(fitted.feature_names().collect()) == list(enumerate(expected_names))
    test_df = create_literal_table(
        spark, [("b", 7.0, 1.0, None), ("unseen", None, None, True)], schema
    )
    assert fitted.wide_table(test_df, "flat").collect() == [
        (0, 1, 0, 2.0, None, 0),
        (0, 0, 0, 0.0, None, 1),
    ]


@pytest.mark.parametrize("job", [one_hot_encoding, baseline_feature_table])
def test_join_based_one_hot_encoding_matches_reference(
    spark, awkward_dir, either_scale, monkeypatch, job
):
    monkeypatch.setattr(one_hot, "INLINE_CATEGORIES", 6)
    assert_same_rows(
        job(spark, awkward_dir), run_reference_query(job.__name__, awkward_dir)
    )


@pytest.mark.parametrize("inline_categories", [6, one_hot.INLINE_CATEGORIES])
def test_fitting_recipes_jointly_matches_fitting_separately(
    spark, awkward_dir, monkeypatch, inline_categories
):
    train_df = part(
        build_incidents_with_split(spark, awkward_dir, GOLD_RECIPE.inputs), "train"
    )
    separate_fits = [recipe.fit(train_df) for recipe in (GOLD_RECIPE, BASELINE_RECIPE)]
    monkeypatch.setattr(one_hot, "INLINE_CATEGORIES", inline_categories)
    for separate, joint in zip(
        separate_fits,
        fit_preprocessors(train_df, GOLD_RECIPE, BASELINE_RECIPE),
        strict=True,
    ):
        assert joint.statistics == separate.statistics
        assert sorted(joint.categories.table.collect()) == sorted(
            separate.categories.table.collect()
        )
    with pytest.raises(ValueError, match="missing_category"):
        fit_preprocessors(train_df, GOLD_RECIPE, Recipe())


@pytest.fixture(scope="module")
def noisy_rows():
    """Generate noisy labelled rows where ``twin`` duplicates ``x``, so their candidate splits always tie."""
    rng = random.Random(5)
    points = [(rng.random(), rng.randrange(2)) for _ in range(150)]
    return [
        (x, x, flag, int(x + flag / 3 + rng.gauss(0, 0.2) > 0.7)) for x, flag in points
    ]
