"""Pure Python reference implementations for logic SQL can't express: CSV parsing and decision tree training."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase, digits
from typing import Any

import pyarrow.parquet as pq

from tests.comparison import Record

csv.field_size_limit(2**31 - 1)


class Delivery:
    """One row of the deliveries table, parsed with the standard library's ``csv`` module."""

    def __init__(self, file: Record):
        self.file = file
        self.content = file["csv_text"].encode()
        lines = [
            line
            for line in csv.reader(
                io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
            )
            if line
        ]
        self.header, *self.records = lines or [[]]
        self.names = [normalize_column_name(field) for field in self.header]
        self.rows = [
            self._by_name(record)
            for record in self.records
            if len(record) <= len(self.header)
        ]

    def _by_name(self, record: Sequence[str]) -> dict[str, str]:
        padded = [*record, *[""] * len(self.names)]
        return {name: padded[self.names.index(name)] for name in self.names}


def read_deliveries(source_dir: str) -> list[Delivery]:
    return [
        Delivery(file)
        for file in pq.read_table(Path(source_dir) / "source_files.parquet").to_pylist()
    ]


def normalize_column_name(field: str) -> str:
    chars = (" " if char.isspace() or char in "_-." else char for char in field.lower())
    return "_".join(
        "".join(char for char in chars if char in f"{ascii_lowercase}{digits} ").split()
    )


def cast_value(text: str, sql_type: str) -> Any:
    if sql_type == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}.get(text.lower())
    if sql_type == "string":
        return text or None
    try:
        number = int(text) if sql_type == "int" else float(text)
    except ValueError:
        return None
    return None if math.isnan(number) else number


def to_dense_rows(sparse_rows: Sequence[Record]) -> list[Record]:
    """Add a dense ``features`` mapping to each row, expanding its ``one_hot`` list and encoding null as -1."""
    one_hot_features = {name for row in sparse_rows for name in row["one_hot"]}
    numeric_features = sparse_rows[0].keys() - {
        "incident_id",
        "update_id",
        "split",
        "one_hot",
        "flag_alto_impacto",
    }
    return [
        {
            **row,
            "features": {name: int(name in row["one_hot"]) for name in one_hot_features}
            | {
                name: -1 if row[name] is None else row[name]
                for name in numeric_features
            },
        }
        for row in sparse_rows
    ]


def impurity(criterion: str, num_rows: int, positives: int) -> Fraction | float:
    proportions = [
        Fraction(count, num_rows)
        for count in (positives, num_rows - positives)
        if count
    ]
    if criterion == "gini":
        return 1 - sum(p * p for p in proportions)
    return -sum(p * math.log2(p) for p in proportions)


def grow_tree(
    rows: Sequence[Record],
    criterion: str,
    max_depth: int,
    min_leaf: int,
    node_id: int = 1,
) -> list[Record]:
    """Fit a decision tree by exhaustive search over features and thresholds, and return its nodes."""
    count = len(rows)
    positives = sum(row["flag_alto_impacto"] for row in rows)
    node = {
        "node_id": node_id,
        "depth": node_id.bit_length() - 1,
        "feature": None,
        "threshold": None,
        "train_rows": count,
        "train_positives": positives,
        "impurity": float(impurity(criterion, count, positives)),
        "prediction": int(positives > count / 2),
    }
    splits = _cuts(rows, criterion, min_leaf) if node["depth"] < max_depth else []
    if not splits or min(splits)[0] >= count * impurity(criterion, count, positives):
        return [node]
    _, feature, threshold = min(splits)
    nodes = [{**node, "feature": feature, "threshold": threshold}]
    for side in (0, 1):
        child_rows = [
            row for row in rows if (row["features"][feature] > threshold) == side
        ]
        nodes += grow_tree(
            child_rows, criterion, max_depth, min_leaf, 2 * node_id + side
        )
    return nodes


def get_decision_path(nodes: Sequence[Record], row: Record) -> list[Record]:
    """Return the nodes on a row's decision path, from root to leaf."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    path = [nodes_by_id[1]]
    while (node := path[-1])["feature"] is not None:
        path.append(
            nodes_by_id[
                2 * node["node_id"]
                + (row["features"].get(node["feature"], 0) > node["threshold"])
            ]
        )
    return path


def _cuts(
    rows: Sequence[Record], criterion: str, min_leaf: int
) -> list[tuple[Fraction | float, str, float]]:
    splits = []
    count = len(rows)
    positives = sum(row["flag_alto_impacto"] for row in rows)
    for feature in rows[0]["features"]:
        sorted_pairs = sorted(
            (row["features"][feature], row["flag_alto_impacto"]) for row in rows
        )
        left_positives = 0
        for left, ((value, label), (next_value, _)) in enumerate(
            pairwise(sorted_pairs), 1
        ):
            left_positives += label
            right = count - left
            if value < next_value and min(left, right) >= min_leaf:
                weighted_impurity = left * impurity(
                    criterion, left, left_positives
                ) + right * impurity(criterion, right, positives - left_positives)
                splits.append((weighted_impurity, feature, (value + next_value) / 2))
    return splits
