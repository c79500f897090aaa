import json
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from breachlake.llm import token_files
from breachlake.llm.queries import BYTE_VOCABULARY
from breachlake.llm.token_files import (
    decode_values,
    encode_values,
    read_blocks,
    read_token_files,
    write_token_files,
)
from breachlake.llm.vocabularies import vocabulary_path
from tests.llm.corpus import documents, reference_token_ids, make_edge_case_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 2**16 - 1, 2**16, 2**24, 2**32 - 1])
        | st.integers(0, 2**32 - 1)
    )
)
def test_encode_decode_round_trip(values):
    assert (
        decode_values(*encode_values(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_control_bytes_encode_value_widths():
    control, data = encode_values(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control.tolist(), data.tolist()) == ([0b11100100], list(range(1, 11)))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns({"shard": lit("x"), "start": lit(1)})
    write_token_files(
        docs,
        str(tmp_path),
        vocabulary_path(BYTE_VOCABULARY),
        end_id=0,
        shard_tokens=6000,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (id, (*reference_token_ids(BYTE_VOCABULARY, text), 0)) for id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        (id for id, _ in rows), key=lambda id: (id is not None, id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    token_counts = Counter(
        token_id for _, token_ids in expected for token_id in token_ids
    )
    counts_by_rank = [
        token_counts[token_id]
        for token_id in json.loads((tmp_path / "manifest.json").read_text())[
            "ids_by_rank"
        ]
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    shards = [path.read_bytes() for path in (tmp_path / "shards").glob("part-*")]
    assert len(shards) > 8 and sum(map(len, shards)) < 1.5 * token_counts.total()
    with pytest.raises(ValueError, match="not a complete shard"):
        list(read_blocks(max(shards, key=len)[:-5]))


def test_oversized_shard_rolls_over_to_new_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 1)
    docs = documents(spark, [(1, " word" * 250_000)] * 3)
    write_token_files(docs, str(tmp_path), vocabulary_path(BYTE_VOCABULARY), 0)
    assert spark.read.parquet(str(tmp_path / "index")).count() == 3
    assert sorted(read_token_files(spark, str(tmp_path)).select("start").collect()) == [
        (0,),
        (250_001,),
        (500_002,),
    ]


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(BYTE_VOCABULARY), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
