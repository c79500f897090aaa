"""Run each preprocessing step in isolation to inspect its effect. All statistics are fitted on the training set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from breachlake.datasets import KEY, LABEL, NOT_INFORMED
from breachlake.functions.columns import alias_columns
from breachlake.functions.numeric import ordinal_encode
from breachlake.operators.frames import aggregate_per_column
from breachlake.operators.preprocessing import Preprocessor, Recipe, fit_outlier_bounds
from breachlake.operators.split import SPLIT, TEST, TRAIN, part
from breachlake.plans.gold.recipes import (
    BASELINE_RECIPE,
    BOOLEAN_COLUMNS,
    COMPANY_SIZE_COLUMNS,
    FLAG_COLUMNS,
    CONTINUOUS_COLUMNS,
    ORDINAL_CATEGORIES,
    NOMINAL_COLUMNS,
    build_incidents_with_split,
)
from breachlake.plans.silver.views import SilverViews


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each incident's split. Exactly 20% of each class is 'test', deterministic across runs and clusters."""
    return build_incidents_with_split(spark, source_dir, []).select(KEY, LABEL, SPLIT)


def iqr_outlier_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the IQR bounds for revenue and employee count, with train and test outlier counts."""
    return summarize_outliers(
        build_incidents_with_split(spark, source_dir, COMPANY_SIZE_COLUMNS)
    )


def winsorized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cap revenue and employee count at their outlier bounds, and flag the capped values."""
    df = build_incidents_with_split(spark, source_dir, COMPANY_SIZE_COLUMNS)
    bounds = fit_outlier_bounds(part(df, TRAIN), COMPANY_SIZE_COLUMNS)
    flag_names = dict(zip(COMPANY_SIZE_COLUMNS, ("revenue_capped", "employees_capped")))
    return df.select(
        KEY,
        SPLIT,
        *(bounds[name].capped(name).alias(name) for name in COMPANY_SIZE_COLUMNS),
        *(
            bounds[name].exceeded_by(name).alias(flag_name)
            for name, flag_name in flag_names.items()
        ),
    )


def train_fitted_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute numeric features with the median, booleans with the mode and categoricals with a constant."""
    categorical_cols = ("industry_primary", "data_source_type")
    df, preprocessor = _fit_preprocessor(
        spark,
        source_dir,
        Recipe(numbers=CONTINUOUS_COLUMNS, booleans=BOOLEAN_COLUMNS),
        *categorical_cols,
    )
    return df.select(KEY, SPLIT, *preprocessor.imputed(), *categorical_cols).fillna(
        NOT_INFORMED, categorical_cols
    )


def ordinal_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal-encode attack vector, attribution confidence and company size in fixed orders, with -1 for unknowns."""
    encoded_cols = (
        ordinal_encode(name, categories)
        for name, categories in ORDINAL_CATEGORIES.items()
    )
    encoded_df = SilverViews(spark, source_dir).incidents().select(KEY, *encoded_cols)
    return encoded_df.toDF(KEY, "vector_code", "confidence_code", "size_code")


def one_hot_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot encode industry, source type and data type, returning the names and indexes of the active features."""
    recipe = Recipe(
        nominals=NOMINAL_COLUMNS, missing_category=NOT_INFORMED, drop_first=True
    )
    df, preprocessor = _fit_preprocessor(spark, source_dir, recipe)
    encoded_df = preprocessor.with_indicator_lists(df, KEY).withColumn(
        "num_features", lit(preprocessor.num_indicators)
    )
    return encoded_df.select(
        KEY, SPLIT, "num_features", "feature_names", "feature_indexes"
    )


def robust_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centre the five continuous features on their medians and scale them by their IQRs, without capping."""
    df, preprocessor = _fit_preprocessor(
        spark, source_dir, Recipe(numbers=CONTINUOUS_COLUMNS, scaled=True)
    )
    return df.select(KEY, SPLIT, *alias_columns(preprocessor.numeric_features()))


def baseline_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the baseline model's features: imputed and fully one-hot encoded, but neither capped nor scaled."""
    df, preprocessor = _fit_preprocessor(spark, source_dir, BASELINE_RECIPE)
    features_df = preprocessor.compact_table(df, KEY, [SPLIT], [LABEL])
    return features_df.select(
        KEY,
        SPLIT,
        "one_hot",
        *BOOLEAN_COLUMNS,
        *FLAG_COLUMNS,
        *BASELINE_RECIPE.numbers,
        LABEL,
    )


def summarize_outliers(df: DataFrame) -> DataFrame:
    """Return the bounds and outlier counts of each capped column. Columns missing from ``df`` get null bounds."""
    df = df.withColumns(
        {
            name: lit(None).cast("double")
            for name in COMPANY_SIZE_COLUMNS
            if name not in df.columns
        }
    )
    bounds = fit_outlier_bounds(part(df, TRAIN), COMPANY_SIZE_COLUMNS)

    def build_aggregates(name: str) -> dict[str, Column]:
        is_outlier = bounds[name].exceeded_by(name)
        return {
            **{
                field: lit(value).cast("double")
                for field, value in bounds[name]._asdict().items()
            },
            **{
                f"{split}_outliers_capped": count_if(is_outlier & (col(SPLIT) == split))
                for split in (TRAIN, TEST)
            },
        }

    return aggregate_per_column(df, COMPANY_SIZE_COLUMNS, build_aggregates)


def _fit_preprocessor(
    spark: SparkSession, source_dir: str, recipe: Recipe, *extra_cols: str
) -> tuple[DataFrame, Preprocessor]:
    df = build_incidents_with_split(spark, source_dir, [*recipe.inputs, *extra_cols])
    return df, recipe.fit(part(df, TRAIN))
