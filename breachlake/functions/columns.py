"""Helpers for referencing columns and combining expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    inline,
    lit,
    when,
)

ColumnOrName = Column | str
Scalar = str | int | float | bool | None


def column(source: ColumnOrName) -> Column:
    """Return ``source`` as a Column. Names are quoted because data-derived names may contain dots or backticks."""
    return (
        col("`" + source.replace("`", "``") + "`")
        if isinstance(source, str)
        else source
    )


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, sorted by code point."""
    return array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )


def explode_to_rows(**columns: Iterable[Column | Scalar]) -> Column:
    """Return a generator expression that zips the lists and explodes them into one row per position."""
    return inline(
        arrays_zip(*(array(*map(lit, values)) for values in columns.values()))
    ).alias(*columns)
