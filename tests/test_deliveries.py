"""Tests for CSV delivery parsing, using the standard library's CSV reader as the reference."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from breachlake.plans.bronze import inspection
from tests.brute_force import read_deliveries, cast_value
from tests.comparison import records


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_header_normalization_counts_variants_and_collisions(spark, source_dir):
    collisions = defaultdict(list)
    for delivery in read_deliveries(source_dir):
        for raw_name, name in set(zip(delivery.header, delivery.names)):
            collisions[delivery.file["dataset"], raw_name, name].append(
                delivery.names.count(name) > 1
            )
    actual = inspection.header_normalization(spark, source_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*key, len(flags), sum(flags)) for key, flags in collisions.items()
    )


def fields_by_column(source_dir):
    fields = defaultdict(list)
    for delivery in read_deliveries(source_dir):
        for name in set(delivery.names):
            fields[delivery.file["dataset"], name] += [
                row[name] for row in delivery.rows
            ]
    return fields


def test_types_are_inferred_from_all_values(spark, source_dir):
    expected = []
    for column, fields in fields_by_column(source_dir).items():
        non_missing = [field for field in fields if field not in ("", "NaN")]
        numeric = [
            field for field in non_missing if set(field) <= set("0123456789+-.eE")
        ]
        counts = {
            "bigint": sum(cast_value(field, "int") is not None for field in numeric),
            "double": sum(cast_value(field, "double") is not None for field in numeric),
            "boolean": sum(field.lower() in ("true", "false") for field in non_missing),
        }
        valid_types = (
            [name for name, count in counts.items() if count == len(non_missing)]
            if non_missing
            else ["double"]
        )
        expected.append(
            (*column, len(non_missing), *counts.values(), [*valid_types, "string"][0])
        )
    assert sorted(
        map(tuple, inspection.csv_type_inference(spark, source_dir).collect())
    ) == sorted(expected)


def test_boolean_fields_are_counted_by_coercion_outcome(spark, source_dir):
    expected = []
    for (dataset, name), fields in fields_by_column(source_dir).items():
        if re.fullmatch("is_.*|earnings_.*|.*_estimated", name):
            counts = Counter(cast_value(field, "boolean") for field in fields)
            empty_count = fields.count("")
            expected.append(
                (
                    dataset,
                    name,
                    counts[True],
                    counts[False],
                    empty_count,
                    counts[None] - empty_count,
                )
            )
    assert sorted(
        map(tuple, inspection.boolean_coercion(spark, source_dir).collect())
    ) == sorted(expected)


def test_rejected_records_are_listed_with_their_positions(spark, source_dir):
    expected = [
        (delivery.file["file_id"], record_number, len(delivery.header), len(record))
        for delivery in read_deliveries(source_dir)
        for record_number, record in enumerate(delivery.records, 1)
        if len(record) > len(delivery.header)
    ]
    actual = inspection.rejected_delivery_records(spark, source_dir).drop(
        "dataset", "file_name", "record"
    )
    assert expected
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
