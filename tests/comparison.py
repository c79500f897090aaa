"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from breachlake.definitions import build_sql_definition

Record = dict[str, Any]


def records(table: DataFrame | pa.Table) -> list[Record]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    naive_fields = [
        pa.field(f.name, pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def run_sql(statement: str, source_dir: str) -> list[Record]:
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return records(connection.sql(statement).to_arrow_table())


def run_reference_query(name: str, source_dir: str) -> list[Record]:
    """Run the named SQL definition against the raw tables in ``source_dir``."""
    return run_sql(build_sql_definition(name), source_dir)


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: Iterable[Record]
) -> None:
    actual = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(found, expected) {differences} in {expected_row}"


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def _sort_key(record: Mapping[str, Any]) -> tuple[list[str], list[float]]:
    values = [record[name] for name in sorted(record)]
    exact_values = ["" if isinstance(value, float) else repr(value) for value in values]
    return exact_values, [
        float(f"{value:.9g}") for value in values if isinstance(value, float)
    ]
