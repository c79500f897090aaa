"""Per-segment model evaluation, and model selection by cross-validation on the training set."""

from __future__ import annotations

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from breachlake.datasets import KEY, LABEL, ROW_ORDER, VECTOR
from breachlake.functions.columns import explode_to_rows
from breachlake.operators.frames import create_literal_table, union_labelled
from breachlake.operators.metrics import OUTCOMES, SCORES, class_totals
from breachlake.operators.preprocessing import fit_preprocessors
from breachlake.operators.split import FOLD, TEST, TRAIN, part, with_folds
from breachlake.plans.gold.recipes import (
    BASELINE_RECIPE,
    GOLD_RECIPE,
    SEED,
    materialize_modelling_rows,
    adapt_recipe_to_table,
    build_incidents_with_split,
)
from breachlake.plans.gold.report import report_on_split
from breachlake.plans.gold.tables import store_gold
from breachlake.plans.modelling.training import (
    GOLD_TREES,
    fit_models,
    scores_of,
    train_all,
)
from breachlake.plans.silver.tables import MASTER, build_master_table, write_ml_table
from breachlake.session import run_in_parallel, materialize, scratch_scope
from breachlake.sources.lake import REPORTS, SILVER, Lake
from breachlake.sources.tables import read_table

SEGMENT_REPORT = "model_metrics_by_segment"
SEGMENT_COLUMNS = ("industry_primary", VECTOR, "porte_empresa")

FOLD_REPORT = "cross_validation"
SELECTED_MODEL_FILE = "cross_validation_choice.txt"
NUM_FOLDS = 5

_FOLD_SCHEMA = (
    "model string, fold int, fit_rows bigint, num_features int, revenue_upper_cap double, held_rows bigint, "
    "held_positives bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, f1 double, "
    "mean_f1 double, is_best boolean"
)


def model_evaluation_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Gold, train the three models, and write the quality report and overall and per-segment test metrics."""
    lake = Lake(spark, output_dir)
    read_raw = partial(read_table, spark, source_dir)
    write_ml_table(
        lake, lake.write(build_master_table(read_raw), SILVER, MASTER), read_raw
    )
    with scratch_scope(spark):
        ml_df = materialize_modelling_rows(lake)
        recipes = (
            adapt_recipe_to_table(recipe, ml_df)
            for recipe in (GOLD_RECIPE, BASELINE_RECIPE)
        )
        gold_preprocessor, baseline_preprocessor = fit_preprocessors(
            part(ml_df, TRAIN), *recipes
        )
        (models_by_dataset, _), _ = run_in_parallel(
            spark,
            partial(train_all, lake, ml_df, gold_preprocessor, baseline_preprocessor),
            partial(store_gold, lake, ml_df, gold_preprocessor),
        )
        segments = explode_to_rows(
            dimension=["all", *SEGMENT_COLUMNS],
            segment=["all", *map(col, SEGMENT_COLUMNS)],
        )
        test_df = part(ml_df, TEST).select("*", segments)
        metrics = {
            dataset: scores_of(models, test_df, ["dimension", "segment"])
            for dataset, models in models_by_dataset.items()
        }
        columns = [
            "model",
            "dataset",
            "dimension",
            "segment",
            *class_totals("test"),
            *OUTCOMES,
            *SCORES,
        ]
        segment_metrics_df = union_labelled(metrics, "dataset").select(columns)
        write_metrics = partial(lake.write, segment_metrics_df, REPORTS, SEGMENT_REPORT)
        return run_in_parallel(
            spark, write_metrics, partial(report_on_split, lake, ml_df)
        )[0]


def tree_cross_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a Gold tree by stratified 5-fold cross-validation on the training set, fitting preprocessing per fold."""
    lake = Lake(spark, output_dir)
    with scratch_scope(spark):
        train_df = part(
            build_incidents_with_split(spark, source_dir, GOLD_RECIPE.inputs), TRAIN
        )
        folds_df = materialize(
            with_folds(train_df, KEY, LABEL, NUM_FOLDS, SEED, ROW_ORDER)
        )
        fold_sizes = dict(folds_df.groupBy(FOLD).count().collect())
        tasks = (
            partial(_evaluate_fold, folds_df, fold, sum(fold_sizes.values()) - size)
            for fold, size in fold_sizes.items()
        )
        results = [
            result
            for fold_results in run_in_parallel(spark, *tasks)
            for result in fold_results
        ]
    mean_f1 = {
        model: fmean(f1 for name, *_, f1 in results if name == model)
        for model, *_ in results
    }
    best_model = max(
        GOLD_TREES, key=lambda tree: (mean_f1.get(tree.name, 0), -tree.max_depth)
    ).name
    records = [
        (model, *rest, mean_f1[model], model == best_model) for model, *rest in results
    ]
    lake.write_document(SELECTED_MODEL_FILE, f"{best_model}\n")
    return lake.write(
        create_literal_table(spark, records, _FOLD_SCHEMA).coalesce(1),
        REPORTS,
        FOLD_REPORT,
    )


def _evaluate_fold(folded: DataFrame, fold: int, fit_rows: int) -> list[tuple]:
    """Fit each tree on the other folds, validate it on ``fold``, and return report columns ``model`` through ``f1``."""
    train_df = folded.where(col(FOLD) != fold)
    validation_df = folded.where(col(FOLD) == fold)
    preprocessor = GOLD_RECIPE.fit(train_df)
    fold_metadata = (
        fold,
        fit_rows,
        preprocessor.num_features,
        preprocessor.statistics["company_revenue_usd", "upper_cap"],
    )
    metrics_df = scores_of(
        fit_models(train_df, preprocessor, *GOLD_TREES), validation_df
    )
    metric_rows = metrics_df.select(
        "model", *class_totals("held"), *OUTCOMES, "accuracy", "f1"
    ).collect()
    return [(model, *fold_metadata, *metrics) for model, *metrics in metric_rows]
