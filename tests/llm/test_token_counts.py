import json
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from breachlake.llm import vocabularies
from breachlake.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, WORD_VOCABULARY
from breachlake.llm.token_counts import count_tokens, whole_tokens, with_token_counts
from breachlake.llm.vocabularies import (
    SentencePieceVocabulary,
    load_vocabulary,
    vocabulary_path,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)

VOCABULARIES = [PIECE_VOCABULARY, BYTE_VOCABULARY, WORD_VOCABULARY]
FRAGMENTS = [
    *" \n\r\t'.,<|>;1aAsStéß▁\u00a0\u0301\u3000漢😀\x85\x1f",
    "  ",
    "the",
    "ll",
    "<|endoftext|>",
    "<s>",
]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=20),
        max_size=8,
    )
)
def test_pre_tokenized_encoding_matches_full_text_encoding(name, texts):
    token_ids = load_vocabulary(vocabulary_path(name)).encode(
        pa.array(texts, pa.string())
    )
    assert [token_ids[row_idx].tolist() for row_idx in range(len(token_ids))] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns({"n_tokens": lit("old"), "a.b": lit(1)})
    expected = [
        {
            "doc_id": id,
            "text": text,
            "n_tokens": len(reference_token_ids(name, text)),
            "a.b": 1,
        }
        for id, text in rows
    ]
    assert_same_rows(with_token_counts(docs, vocabulary_path(name)), expected)


def test_whole_tokens_skip_merge_step(monkeypatch):
    path = vocabulary_path(PIECE_VOCABULARY)
    merge_inputs = []
    vocabulary = SentencePieceVocabulary(path)
    original_merge = vocabulary.merge
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda texts: merge_inputs.extend(texts) or original_merge(texts),
    )
    counts = count_tokens(
        pa.array(["the house of zqxjkv, the end"]), vocabulary, whole_tokens(path)
    )
    assert counts.tolist() == [
        len(reference_token_ids(PIECE_VOCABULARY, "the house of zqxjkv, the end"))
    ]
    assert merge_inputs and all(text in " zqxjkv" for text in merge_inputs)


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(Path(vocabulary_path(BYTE_VOCABULARY)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    token_ids = load_vocabulary(str(path)).encode(pa.array(EDGE_CASE_TEXTS))
    tokenizer = Tokenizer.from_file(str(path))
    assert [token_ids[row_idx].tolist() for row_idx in range(len(token_ids))] == [
        tokenizer.encode(text or "").ids for text in EDGE_CASE_TEXTS
    ]


def test_worker_evicts_previous_stage_vocabulary_only_on_cache_miss(monkeypatch):
    monkeypatch.setattr(vocabularies, "_LOADED", {})

    def load_in_stage(stage_id, name):
        with mock.patch.object(
            vocabularies.TaskContext,
            "get",
            return_value=mock.Mock(stageId=lambda: stage_id),
        ):
            return load_vocabulary(vocabulary_path(name))

    assert load_in_stage(1, WORD_VOCABULARY) is load_in_stage(2, WORD_VOCABULARY)
    stage_vocabularies = [
        load_in_stage(3, name) for name in (PIECE_VOCABULARY, BYTE_VOCABULARY)
    ]
    assert [
        entry.vocabulary for entry in vocabularies._LOADED.values()
    ] == stage_vocabularies


def test_empty_input(spark):
    assert (
        with_token_counts(
            documents(spark, []), vocabulary_path(PIECE_VOCABULARY)
        ).collect()
        == []
    )
