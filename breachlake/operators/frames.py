"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, explode, first, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breachlake.functions.columns import Scalar, alias_columns
from breachlake.functions.numeric import nan_to_null


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name in columns_of_type(df, "double", "float")}
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls with per-column values, skipping columns whose fill value is None."""
    return df.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def columns_of_type(df: DataFrame, *sql_types: str) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type in sql_types]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with matching columns, prepending ``label_col`` with each source's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def cross_join_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row, allowing Spark to compute them concurrently."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregate_dfs
    )
    return unioned_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned_df.columns)
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the results of ``build_aggregates``, in a single scan."""
    column_aggs = [build_aggregates(name) for name in columns]
    stat_arrays = {
        statistic: array(*(aggs[statistic] for aggs in column_aggs))
        for statistic in column_aggs[0]
    }
    zipped = arrays_zip(lit(list(columns)), *stat_arrays)
    return df.agg(*alias_columns(stat_arrays)).select(
        inline(zipped).alias("column_name", *stat_arrays)
    )


def create_literal_table(
    spark: SparkSession, records: Iterable[Sequence[Scalar]], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted values, using Arrow to avoid starting Python workers on executors."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expensive_expr: Column
) -> DataFrame:
    """Add a column via a single-element explode so the optimizer cannot inline it into each downstream filter."""
    return df.withColumn(name, explode(array(expensive_expr)))
