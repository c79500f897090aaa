import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from breachlake.llm.arrays import RaggedArray
from breachlake.llm.repeated_passages import (
    PassageDedupConfig,
    with_repeats_removed,
    remove_repeated_passages,
)
from breachlake.llm.run_length_index import (
    RunLengthIndex,
    find_repeated_windows,
    build_suffix_array,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose

TEXTS = st.lists(
    st.text("ab", max_size=40) | st.text("a\x00é", max_size=12), min_size=1, max_size=8
)


def brute_force(rows, width):
    """Yield the expected (id, remaining bytes, removed spans) for each row."""
    min_id_by_window = {}
    encoded_rows = [(id, (text or "").encode()) for id, text in rows]
    for id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], id)
    for id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if id is not None and min_id_by_window[data[start : start + width]] < id:
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield id, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), spans


def make_repetitive_rows():
    rng = random.Random(0)
    passage = generate_prose(500, 70)
    rows = make_edge_case_rows(3000)
    for id in range(100, 220):
        source_text = rng.choice(rows)[1] or ""
        start = rng.randint(0, len(source_text))
        excerpt = source_text[start : start + rng.choice([30, 49, 50, 51, 400])]
        parts = [
            generate_prose(id, rng.randint(0, 30)),
            excerpt,
            passage[: id * 5 % 600],
        ]
        rows.append((id, "".join(rng.sample(parts, 3))))
    return [
        *rows,
        *((id, rows[25][1]) for id in range(300, 330)),
        (400, "x" * 50),
        (401, "x" * 49),
        (None, passage),
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_suffixes_are_sorted(texts):
    data = b"".join(text.encode() + b"\xff" for text in texts)
    expected = sorted(
        range(len(data)), key=lambda start: data[start : data.index(0xFF, start) + 1]
    )
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, st.integers(2, 9), st.randoms())
def test_index_finds_windows_shared_with_lower_id_documents(texts, width, rng):
    rows = [(rng.randint(-2, 2), text.encode()) for text in texts]
    expected = [
        start + width <= len(data)
        and any(
            data[start : start + width] in other_data
            for other_id, other_data in rows
            if other_id < doc_id
        )
        for doc_id, data in rows
        for start in range(len(data))
    ]
    assert (
        find_repeated_windows(
            RaggedArray.of_bytes(pa.array(texts)),
            np.array([id for id, _ in rows]),
            width,
        ).tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = np.frombuffer(generate_prose(1, 200).encode() + b"\xff", np.uint8)
    single_index = RunLengthIndex.of(text)
    repeated_index = RunLengthIndex.of(np.tile(text, 50))
    assert len(repeated_index.symbols) <= len(
        single_index.symbols
    ) + 50 and repeated_index.lengths.sum() == 50 * len(text)


@pytest.mark.parametrize(
    "passages",
    [
        PassageDedupConfig(),
        PassageDedupConfig(50, 300, 20_000, 1500),
        PassageDedupConfig(5, 1000, 50_000, 4000),
    ],
    ids=["production", "crowded shards", "short passages"],
)
def test_removal_matches_brute_force(spark, no_broadcasts, passages):
    rows = make_repetitive_rows()
    docs = documents(spark, rows).withColumns(
        {"removed_spans": lit(1), "version": lit("x"), "start": lit(2)}
    )
    result_rows = with_repeats_removed(docs, passages).collect()
    assert {(row.version, row.start) for row in result_rows} == {("x", 2)}
    actual = Counter(
        (row.doc_id, row.kept_bytes, tuple(row.removed_spans)) for row in result_rows
    )
    assert actual == Counter(brute_force(rows, passages.width))


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = "0123456789" * 5
    # 'é' and 'ũ' share their last UTF-8 byte, so the repeated span starts mid-character.
    rows = [
        (1, f"é{passage}"),
        (2, f"own ũ{passage}, too"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert actual == [rows[0], (2, "own , too"), (4, None), (5, "")]


def test_empty_input(spark):
    assert with_repeats_removed(documents(spark, [])).collect() == []
