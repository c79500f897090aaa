"""Training categories of nominal columns, stored in a DataFrame to support arbitrarily high cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from breachlake.functions.numeric import ordinal_encode
from breachlake.operators.frames import create_literal_table
from breachlake.operators.joins import join_lookup
from breachlake.operators.ranks import with_place
from breachlake.session import materialize

# Maximum number of categories to inline in the query plan. Larger sets use a lookup join.
INLINE_CATEGORIES = 1_000

_CATEGORY_SCHEMA = "column_name string, category string, place int"


@dataclass(frozen=True)
class CategoryIndex:
    """Mapping from each column's categories to zero-based indexes in code point order.

    ``table`` holds ``column_name``, ``category`` and the index ``place``. For small category sets, ``inline``
    holds the same categories as ordered lists.
    """

    table: DataFrame
    inline: Mapping[str, Sequence[str]] | None

    @classmethod
    def of(cls, categories_df: DataFrame) -> CategoryIndex:
        """Build an index from a DataFrame of distinct (``column_name``, ``category``) pairs."""
        head_rows = categories_df.orderBy("column_name", "category").take(
            INLINE_CATEGORIES + 1
        )
        if len(head_rows) > INLINE_CATEGORIES:
            ranked_df = with_place(
                materialize(categories_df), ["column_name"], "category"
            )
            return cls(
                materialize(ranked_df.withColumn("place", col("place") - 1)), None
            )
        inline: dict[str, list[str]] = {}
        for name, category in head_rows:
            inline.setdefault(name, []).append(category)
        return cls.listed(categories_df.sparkSession, inline)

    @classmethod
    def listed(
        cls, spark: SparkSession, inline: Mapping[str, Sequence[str]]
    ) -> CategoryIndex:
        records = [
            (name, value, index)
            for name, values in inline.items()
            for index, value in enumerate(values)
        ]
        return cls(create_literal_table(spark, records, _CATEGORY_SCHEMA), inline)

    def restricted_to(self, columns: Sequence[str]) -> CategoryIndex:
        if self.inline is None:
            return CategoryIndex(
                self.table.where(col("column_name").isin(list(columns))), None
            )
        return self.listed(
            self.table.sparkSession,
            {name: self.inline[name] for name in self.inline if name in columns},
        )

    def count(self, name: str) -> int:
        return self._summary.get(name, (0, None))[0]

    def first(self, name: str) -> str | None:
        return self._summary.get(name, (0, None))[1]

    def with_place(
        self, df: DataFrame, name: str, value: Column, output_col: str, spread_by: str
    ) -> DataFrame:
        """Add the category index of ``value``, or -1 if unseen. See ``join_lookup`` for ``spread_by``."""
        if self.inline is not None:
            return df.withColumn(
                output_col, ordinal_encode(value, self.inline.get(name, []))
            )
        lookup_df = (
            self.table.where(col("column_name") == name)
            .select("category", "place")
            .toDF("_category", output_col)
        )
        joined_df = join_lookup(
            df.withColumn("_category", value), lookup_df, ["_category"], spread_by
        )
        return joined_df.drop("_category").fillna({output_col: -1})

    @cached_property
    def _summary(self) -> dict[str, tuple[int, str]]:
        if self.inline is not None:
            return {
                name: (len(values), values[0]) for name, values in self.inline.items()
            }
        summary_df = self.table.groupBy("column_name").agg(
            F.count("*"), F.min("category")
        )
        return {
            name: (count, first_category)
            for name, count, first_category in summary_df.collect()
        }
