"""Per-incident predictions for each decision tree, an exact-split tree, and rule-based baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from breachlake.datasets import KEY, LABEL, SIZE_BANDS
from breachlake.functions.numeric import flag
from breachlake.operators.metrics import evaluate
from breachlake.operators.preprocessing import Recipe
from breachlake.operators.split import SPLIT, TRAIN, part
from breachlake.operators.tree_growth import fit_exact_tree
from breachlake.operators.trees import Features, Model, TreeSettings
from breachlake.plans.gold.recipes import (
    BASELINE_RECIPE,
    GOLD_RECIPE,
    build_incidents_with_split,
)
from breachlake.plans.modelling.training import (
    BASELINE_MODEL,
    BASELINE_TREE,
    ENTROPY_TREE,
    GINI_TREE,
    fit_models,
    save_as,
)
from breachlake.plans.silver.views import SilverViews
from breachlake.sources.lake import Lake


def gini_tree_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the shallow, interpretable Gini tree on Gold features, and predict the impact label for every incident."""
    _, predictions_df = _train_and_predict(spark, source_dir, GOLD_RECIPE, GINI_TREE)
    return predictions_df


def entropy_tree_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the deeper entropy tree on Gold features, and predict the impact label for every incident."""
    _, predictions_df = _train_and_predict(spark, source_dir, GOLD_RECIPE, ENTROPY_TREE)
    return predictions_df


def baseline_tree_predictions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the baseline tree, save it with its preprocessor, and predict the impact label for every incident."""
    model, predictions_df = _train_and_predict(
        spark, source_dir, BASELINE_RECIPE, BASELINE_TREE
    )
    save_as(Lake(spark, output_dir), BASELINE_MODEL, model)
    return predictions_df


def exact_gini_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the shallow Gold tree over all split thresholds, not just bin boundaries, and return its nodes."""
    train_df = part(
        build_incidents_with_split(spark, source_dir, GOLD_RECIPE.inputs), TRAIN
    )
    return fit_exact_tree(
        train_df, Features.of(GOLD_RECIPE.fit(train_df)), LABEL, GINI_TREE
    ).node_table(spark)


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate four rule-based baselines on all incidents. A trained tree is only useful if it outperforms them."""
    silver = SilverViews(spark, source_dir)
    baseline_rules = {
        "always_low": lit(0),
        "always_high": lit(1),
        "ransomware_rule": col("flag_ransomware"),
        "large_company_rule": flag(col("porte_empresa") == SIZE_BANDS[-1]),
    }
    return evaluate(
        silver.labelled(silver.incidents(), ["flag_ransomware", "porte_empresa"]),
        LABEL,
        baseline_rules,
    )


def _train_and_predict(
    spark: SparkSession, source_dir: str, recipe: Recipe, settings: TreeSettings
) -> tuple[Model, DataFrame]:
    df = build_incidents_with_split(spark, source_dir, recipe.inputs)
    (model,) = fit_models(df, recipe.fit(part(df, TRAIN)), settings)
    return model, model.score(df, KEY, SPLIT, LABEL)
