"""Feature preprocessing, with all statistics fitted on training data only.

A ``Recipe`` defines the transformations for each column. Fitting it returns a ``Preprocessor``, which holds
the fitted statistics and a category table. MLlib's transformers are not used because their quantiles are
approximate and its encoder drops the last category, not the first.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    size,
    transform,
    when,
)

from breachlake.functions.columns import alias_columns
from breachlake.functions.numeric import clipped, ordinal_encode, is_out_of_bounds
from breachlake.operators.frames import create_literal_table
from breachlake.operators.one_hot import CategoryIndex
from breachlake.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILES,
    ColumnQuantiles,
    compute_column_quantiles,
)
from breachlake.session import run_in_parallel

# Fitted values keyed by (column, statistic); None if the column has no non-null training values.
Statistics = dict[tuple[str, str], float | None]


class OutlierBounds(NamedTuple):
    """A column's quartiles and IQR fences. All fields are None if it has no non-null values."""

    q1: float | None = None
    q3: float | None = None
    lower_cap: float | None = None
    upper_cap: float | None = None

    @classmethod
    def of(cls, quantiles: ColumnQuantiles) -> OutlierBounds:
        if quantiles.count == 0:
            return cls()
        q1 = quantiles.quantile(0.25)
        q3 = quantiles.quantile(0.75)
        return cls(
            q1, q3, q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
        )

    def capped(self, name: str) -> Column:
        return clipped(name, self.lower_cap, self.upper_cap)

    def exceeded_by(self, name: str) -> Column:
        return is_out_of_bounds(name, self.lower_cap, self.upper_cap)


def fit_outlier_bounds(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, OutlierBounds]:
    return {
        name: OutlierBounds.of(quantiles)
        for name, quantiles in compute_column_quantiles(
            train_df, columns, [0.25, 0.75]
        ).items()
    }


@dataclass(frozen=True)
class Recipe:
    """Specification of feature columns and their transformations.

    ordinals: columns encoded as the value's index in a given list, or -1 if not listed.
    nominals: columns one-hot encoded on their training categories; null is treated as ``missing_category``.
    drop_first: whether to drop the indicator for each nominal column's first category.
    numbers: numeric columns whose nulls are imputed with the median.
    capped: the subset of ``numbers`` clipped to their outlier bounds before imputation.
    scaled: whether ``numbers`` are then centred on the median and divided by the interquartile range.
    booleans: columns encoded as 0/1, with nulls imputed with the mode (0 on a tie).
    unchanged: passthrough columns.
    """

    ordinals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    nominals: Sequence[str] = ()
    missing_category: str = "missing"
    drop_first: bool = False
    numbers: Sequence[str] = ()
    capped: Sequence[str] = ()
    scaled: bool = False
    booleans: Sequence[str] = ()
    unchanged: Sequence[str] = ()

    @property
    def inputs(self) -> list[str]:
        return [
            *self.ordinals,
            *self.nominals,
            *self.numbers,
            *self.booleans,
            *self.unchanged,
        ]

    def restricted_to(self, columns: Collection[str]) -> Recipe:
        """Return a copy of this spec restricted to ``columns``."""
        groups = ("nominals", "numbers", "capped", "booleans", "unchanged")
        filtered_groups = {
            group: tuple(name for name in getattr(self, group) if name in columns)
            for group in groups
        }
        ordinals = {
            name: levels for name, levels in self.ordinals.items() if name in columns
        }
        return replace(self, ordinals=ordinals, **filtered_groups)

    def fit(self, train_df: DataFrame) -> Preprocessor:
        """Fit a preprocessor in a few scans of ``train_df``, shuffling only counts and distinct categories."""
        return fit_preprocessors(train_df, self)[0]

    def category(self, name: str) -> Column:
        return coalesce(name, lit(self.missing_category))


def fit_preprocessors(train_df: DataFrame, *specs: Recipe) -> list[Preprocessor]:
    """Fit multiple specs using shared scans. All specs must have the same ``missing_category``."""
    if len({spec.missing_category for spec in specs}) != 1:
        raise ValueError(
            "Recipes that are fitted together must have the same missing_category."
        )
    numeric_cols = _ordered_union(spec.numbers for spec in specs)
    needs_scaling = any(spec.scaled for spec in specs)
    probabilities = (
        QUARTILES.values()
        if needs_scaling or any(spec.capped for spec in specs)
        else [0.5]
    )
    nominal_exprs = {
        name: spec.category(name) for spec in specs for name in spec.nominals
    }
    quantiles_by_column, modes, categories = run_in_parallel(
        train_df.sparkSession,
        lambda: compute_column_quantiles(
            train_df, numeric_cols, probabilities, fillable=needs_scaling
        ),
        lambda: _fit_modes(train_df, _ordered_union(spec.booleans for spec in specs)),
        lambda: _fit_categories(train_df, nominal_exprs),
    )
    return [
        Preprocessor(
            spec,
            _fit_statistics(spec, quantiles_by_column, modes),
            categories.restricted_to(spec.nominals),
        )
        for spec in specs
    ]


@dataclass(frozen=True)
class Preprocessor:
    """A fitted ``Recipe``. Feature order is: ordinal, one-hot indicator, numeric, boolean and passthrough.

    Methods that take a ``row_id`` use that column to salt joins on skewed categories.
    """

    recipe: Recipe
    statistics: Statistics
    categories: CategoryIndex

    @property
    def num_indicators(self) -> int:
        return sum(map(self._num_indicated, self.recipe.nominals))

    @property
    def num_features(self) -> int:
        return len(self._positions()) + self.num_indicators

    def feature_names(self) -> DataFrame:
        """Return each ``feature`` name with its zero-based ``position``."""
        names_df = create_literal_table(
            self.categories.table.sparkSession,
            self._positions(),
            "position int, feature string",
        )
        for name in self.recipe.nominals:
            index = self._index(name, col("place"))
            feature = concat(lit(f"{name}_"), "category")
            categories_df = self.categories.table.where(
                (col("column_name") == name) & (index >= 0)
            )
            names_df = names_df.union(
                categories_df.select(index + len(self.recipe.ordinals), feature)
            )
        return names_df

    def numeric_features(self) -> dict[str, Column]:
        """Return expressions for all features except the one-hot indicators."""
        return {**self._ordinals(), **self._measures()}

    def indicated_categories(self) -> dict[str, Column]:
        """Return each nominal column's category, replacing the first category with null if ``drop_first`` is set."""
        categories = {name: self.recipe.category(name) for name in self.recipe.nominals}
        if not self.recipe.drop_first:
            return categories
        return {
            name: when(value != self.categories.first(name), value)
            for name, value in categories.items()
        }

    def with_indicator_lists(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add each row's active indicators as ``feature_names`` and their one-hot indexes as ``feature_indexes``."""
        df, indexes = self._with_indexes(df, row_id)
        names = (
            when(
                index >= 0, concat(lit(f"{name}_"), self.recipe.category(name))
            ).otherwise("")
            for name, index in indexes.items()
        )
        return df.withColumns(
            {
                "feature_names": array_remove(array(*names).cast("array<string>"), ""),
                "feature_indexes": array_remove(
                    array(*indexes.values()).cast("array<int>"), -1
                ),
            }
        )

    def compact_table(
        self,
        df: DataFrame,
        row_id: str,
        leading_cols: Sequence[str],
        trailing_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ID, ``leading_cols``, features and ``trailing_cols``. ``one_hot`` lists active indicator names."""
        features = alias_columns(
            {**self._ordinals(), "one_hot": col("feature_names"), **self._measures()}
        )
        return self.with_indicator_lists(df, row_id).select(
            row_id, *leading_cols, *features, *trailing_cols
        )

    def long_table(
        self, df: DataFrame, row_id: str, leading_cols: Sequence[str]
    ) -> DataFrame:
        """Return features in long format with the ID and ``leading_cols``, omitting indicators that are 0."""
        feature_exprs = self.numeric_features()
        indicator_positions = transform(
            "feature_indexes", lambda index: index + len(self.recipe.ordinals)
        )
        feature_arrays = (
            concat(
                lit([position for position, _ in self._positions()]),
                indicator_positions,
            ),
            concat(lit(list(feature_exprs)), "feature_names"),
            concat(
                array(*feature_exprs.values()),
                array_repeat(lit(1.0), size("feature_names")),
            ),
        )
        features = inline(arrays_zip(*feature_arrays)).alias(
            "feature_index", "feature", "feature_value"
        )
        return self.with_indicator_lists(df, row_id).select(
            row_id, *leading_cols, features
        )

    def wide_table(
        self, df: DataFrame, row_id: str, trailing_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one column per feature, followed by ``trailing_cols``.

        All feature names must be collected to the driver to build the schema.
        """
        df, indexes = self._with_indexes(df, row_id)
        leading_exprs = self._ordinals()
        trailing_exprs = {
            **self._measures(),
            **{name: col(name) for name in trailing_cols},
        }
        source_exprs = {**leading_exprs, **indexes, **trailing_exprs}
        aliases = {name: f"c{position}" for position, name in enumerate(source_exprs)}
        # Use SQL strings to send thousands of expressions to Spark in a single call.
        indicators = [
            f"int({aliases[name]} = {index})"
            for name in indexes
            for index in self._indexes_of(name)
        ]
        select_exprs = [
            *map(aliases.get, leading_exprs),
            *indicators,
            *map(aliases.get, trailing_exprs),
        ]
        names = [row.feature for row in sorted(self.feature_names().collect())]
        aliased_df = df.select(*source_exprs.values()).toDF(*aliases.values())
        return aliased_df.selectExpr(*select_exprs).toDF(
            *feature_columns(names), *trailing_cols
        )

    def imputed(self) -> list[Column]:
        """Return the numeric and boolean columns with nulls imputed and no other transformations applied."""
        numeric_exprs = {
            name: coalesce(name, lit(self.statistics[name, "median"]))
            for name in self.recipe.numbers
        }
        return alias_columns(
            {
                **numeric_exprs,
                **{
                    name: self._boolean(name).cast("boolean")
                    for name in self.recipe.booleans
                },
            }
        )

    def _positions(self) -> list[tuple[int, str]]:
        """Return (position in the full feature list, name) for each non-indicator feature."""
        leading = self.recipe.ordinals
        trailing = (*self.recipe.numbers, *self.recipe.booleans, *self.recipe.unchanged)
        return [
            *enumerate(leading),
            *enumerate(trailing, len(leading) + self.num_indicators),
        ]

    def _num_indicated(self, name: str) -> int:
        return max(self.categories.count(name) - self.recipe.drop_first, 0)

    def _indexes_of(self, name: str) -> range:
        """Return a column's indicator index range. Indexes are zero-based and span all nominal columns."""
        offset = sum(
            map(
                self._num_indicated,
                self.recipe.nominals[: self.recipe.nominals.index(name)],
            )
        )
        return range(offset, offset + self._num_indicated(name))

    def _index(self, name: str, category_index: Column) -> Column:
        """Map a category index to its indicator index, or -1 if the category is dropped or unseen."""
        relative_index = category_index - int(self.recipe.drop_first)
        return when(
            relative_index >= 0, relative_index + self._indexes_of(name).start
        ).otherwise(-1)

    def _with_indexes(
        self, df: DataFrame, row_id: str
    ) -> tuple[DataFrame, dict[str, Column]]:
        for name in self.recipe.nominals:
            df = self.categories.with_place(
                df, name, self.recipe.category(name), f"_place_{name}", row_id
            )
        return df, {
            name: self._index(name, col(f"_place_{name}"))
            for name in self.recipe.nominals
        }

    def _ordinals(self) -> dict[str, Column]:
        return {
            name: ordinal_encode(name, levels)
            for name, levels in self.recipe.ordinals.items()
        }

    def _measures(self) -> dict[str, Column]:
        return {
            **{name: self._number(name) for name in self.recipe.numbers},
            **{name: self._boolean(name) for name in self.recipe.booleans},
            **{name: col(name) for name in self.recipe.unchanged},
        }

    def _number(self, name: str) -> Column:
        value = col(name).cast("double")
        median = lit(self.statistics[name, "median"])
        if name in self.recipe.capped:
            value = clipped(
                value,
                self.statistics[name, "lower_cap"],
                self.statistics[name, "upper_cap"],
            )
        value = coalesce(value, median)
        return (
            (value - median) / self.statistics[name, "scale"]
            if self.recipe.scaled
            else value
        )

    def _boolean(self, name: str) -> Column:
        return coalesce(
            col(name).cast("int"), lit(self.statistics[name, "mode"]).cast("int")
        )


def feature_columns(feature_names: Sequence[str]) -> list[str]:
    """Return a unique column name for each feature, adding a numeric suffix on collision.

    Spark column names are case-insensitive, so the indicators for 'Retail' and 'retail' would otherwise collide.
    """
    columns, used_names = [], set()
    for name in feature_names:
        candidate, suffix = name, 1
        while candidate.upper().lower() in used_names:
            suffix += 1
            candidate = f"{name}__{suffix}"
        used_names.add(candidate.upper().lower())
        columns.append(candidate)
    return columns


def _ordered_union(groups: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(chain.from_iterable(groups)))


def _fit_modes(
    train_df: DataFrame, boolean_cols: Sequence[str]
) -> dict[str, float | None]:
    mode_exprs = (
        (2 * F.sum(col(name).cast("int")) > count(name)).cast("double")
        for name in boolean_cols
    )
    return (
        dict(zip(boolean_cols, train_df.agg(*mode_exprs).first()))
        if boolean_cols
        else {}
    )


def _fit_categories(
    train_df: DataFrame, nominal_exprs: Mapping[str, Column]
) -> CategoryIndex:
    if not nominal_exprs:
        return CategoryIndex.listed(train_df.sparkSession, {})
    unpivoted_df = train_df.select(*alias_columns(nominal_exprs)).unpivot(
        [], list(nominal_exprs), "column_name", "category"
    )
    return CategoryIndex.of(unpivoted_df.distinct())


def _fit_statistics(
    spec: Recipe,
    quantiles_by_column: Mapping[str, ColumnQuantiles],
    modes: Mapping[str, float | None],
) -> Statistics:
    """Fit clipping, imputation and scaling, each on the previous step's output, without rescanning the data."""
    statistics: Statistics = {}
    for name in spec.numbers:
        quantiles = quantiles_by_column[name]
        if name in spec.capped:
            bounds = OutlierBounds.of(quantiles)
            statistics[name, "lower_cap"], statistics[name, "upper_cap"] = (
                bounds.lower_cap,
                bounds.upper_cap,
            )
            quantiles = quantiles.clipped(bounds.lower_cap, bounds.upper_cap)
        median = statistics[name, "median"] = quantiles.quantile(0.5)
        if spec.scaled:
            statistics[name, "scale"] = (
                None if median is None else _iqr_scale(quantiles.filled(median))
            )
    return statistics | {(name, "mode"): modes[name] for name in spec.booleans}


def _iqr_scale(quantiles: ColumnQuantiles) -> float:
    """Return the interquartile range, or 1 if it is zero."""
    return (quantiles.quantile(0.75) - quantiles.quantile(0.25)) or 1.0
