import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from breachlake.functions import dates, numeric, text
from breachlake.operators.frames import create_literal_table
from tests.comparison import records


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, sql_type="string"):
        df = create_literal_table(
            spark, [(value,) for value in values], f"x {sql_type}"
        )
        return [row["y"] for row in records(df.select(column_fn(col("x")).alias("y")))]

    return evaluate


def test_standardized_strips_unicode_whitespace_and_keeps_blank_strings_empty(apply):
    raw = ["\u00a0\tData Breach\u3000\n", "SAÚDE", " \t", None]
    assert apply(text.standardized, raw) == ["data breach", "saúde", "", None]


def test_snake_case_normalizes_headers_and_is_idempotent(apply):
    names = apply(
        text.snake_case,
        ["Direct Loss (USD)", " *DIRECT--LOSS.usd_ ", "Desk nº (é) 1", "()", "a(b)c"],
    )
    assert names == ["direct_loss_usd", "direct_loss_usd", "desk_n_1", "", "abc"]
    assert apply(text.snake_case, names) == names


def test_full_match_rejects_trailing_newline(apply):
    assert apply(
        lambda x: text.matches_fully(x, "[A-Z]{2}"), ["BR", "BR\n", "br", None]
    ) == [True, False, False, None]


def test_labels_round_half_to_even(apply):
    assert apply(text.dollar_label, [1234.5, 1235.5, -50.0, -0.2, None], "double") == [
        "$1,234",
        "$1,236",
        "$-50",
        "$0",
        None,
    ]
    assert apply(
        lambda x: text.format_with_unit(x, " dias"), [8.5, 1200.0, None], "double"
    ) == ["8 dias", "1200 dias", None]
    assert apply(lambda x: text.format_with_unit(100 * x, "%"), [0.125], "double") == [
        "12%"
    ]


def test_iso_dates_and_timestamps_parse_as_utc(apply):
    parsed = apply(dates.parsed_timestamp, ["2020-02-29", "1969-12-31T23:59:59Z"])
    assert parsed == [datetime(2020, 2, 29), datetime(1969, 12, 31, 23, 59, 59)]


def test_invalid_date_strings_parse_to_null(apply):
    out_of_range = [
        "2021-02-29",
        "2021-13-01",
        "2021-01-01T24:00:00Z",
        "2021-01-01T23:59:60Z",
        "0000-01-01",
    ]
    malformed = [
        "",
        "2023-04",
        "17/06/2020",
        "2021-1-1",
        " 2021-01-01",
        "2021-01-01T10:00:00",
        "2021-01-01 10:00:00Z",
    ]
    assert set(apply(dates.parsed_timestamp, out_of_range + malformed)) == {None}


def test_elapsed_days_round_down_and_ignore_date_boundaries(apply):
    start = dates.parsed_timestamp(lit("1969-12-31T23:00:00Z"))
    ends = [
        "1970-01-01T01:00:00Z",
        "1969-12-31T22:00:00Z",
        "1970-01-01T23:00:00Z",
        None,
    ]
    assert apply(
        lambda x: dates.elapsed_days(start, dates.parsed_timestamp(x)), ends
    ) == [0, -1, 1, None]


def test_calendar_dates_use_utc(apply):
    timestamps = ["2021-12-31T23:59:59Z", "1969-12-31T00:00:01Z"]
    assert apply(lambda x: dates.utc_date(dates.parsed_timestamp(x)), timestamps) == [
        date(2021, 12, 31),
        date(1969, 12, 31),
    ]


def test_band_lower_bounds_are_inclusive(apply):
    counts = [-1.0, 99.0, 100.0, 499.0, 500.0, None]
    bands = apply(lambda x: numeric.band(x, (100, 500), "SML", "?"), counts, "double")
    assert bands == ["S", "S", "M", "M", "L", "?"]


def test_clipping_preserves_nulls_and_ignores_missing_bounds(apply):
    assert apply(
        lambda x: numeric.clipped(x, 0.0, 1.0), [None, -1.0, 0.5, 2.0], "double"
    ) == [None, 0.0, 0.5, 1.0]
    assert apply(lambda x: numeric.clipped(x, None, None), [-1.0], "double") == [-1.0]


def test_ratio_is_zero_for_zero_or_null_denominator(apply):
    assert apply(
        lambda x: numeric.ratio_or_zero(lit(1.0), x), [0.0, None, -4.0], "double"
    ) == [0.0, 0.0, -0.25]


def test_ordinal_encode_maps_unknown_categories_to_minus_one(apply):
    assert apply(
        lambda x: numeric.ordinal_encode(x, ["low", "high"]),
        ["high", "low", "Low", None],
    ) == [1, 0, -1, -1]
    assert apply(lambda x: numeric.ordinal_encode(x, []), ["low"]) == [-1]


def test_rounding_to_significant_bits_is_monotonic(apply):
    values = [
        -math.inf,
        -1e308,
        -1.01,
        -1.0,
        -5e-324,
        0.0,
        1e-300,
        1.0,
        1.001,
        1.5,
        1e308,
        math.inf,
    ]
    rounded = apply(lambda x: numeric.round_to_significant_bits(x, 7), values, "double")
    assert rounded == sorted(rounded)
    assert rounded[7] == rounded[8] < rounded[9]
