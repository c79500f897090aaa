from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, length, lit

import corpus_pipeline
from breachlake.llm.queries import read_corpus_table
from breachlake.session import materialize
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.llm.test_quality_rules import PROSE_SAMPLES

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept",
    "row",
    "size",
    "start",
    "length",
    "spans",
    "removed_spans",
    "component_id",
    "key",
    "a.b",
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    english, german, french, polish = (
        PROSE_SAMPLES[lang, "latin"] for lang in ("en", "de", "fr", "pl")
    )
    texts = [
        f"{english} {german}",
        f"{english} {german} Ende.",
        f"{french}\n{english}",
        polish,
        "too short",
        None,
    ]
    docs = documents(
        spark,
        [(id, text, None, "web", 0) for id, text in enumerate(texts)],
        EXTRA_COLUMNS_DDL,
    )
    schema, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == schema
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    assert [sorted(output) for output in stage_outputs] == [
        [0, 1, 2, 3],
        *[[0, 2, 3]] * 3,
    ]
    assert (
        stage_outputs[2]
        == stage_outputs[3]
        == {0: texts[0], 2: f"{french}\n", 3: polish}
    )
    assert docs.where(length("text") != col("n_chars")).isEmpty()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, sample_dir, stage):
    rows = [
        (id, text, None, [None, "a", "b"][row_idx % 3], None)
        for row_idx, (id, text) in enumerate(make_edge_case_rows())
    ]
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit(1), lit(2)))
    )
    result = stage(spark, docs, sample_dir)
    assert result.collect()
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences


def test_empty_corpus(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_removes_duplicates_and_short_texts_from_sample_corpus(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    doc_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).where("start = 0").collect()
    )
    assert len({texts[id] for id in doc_counts}) == len(doc_counts) > len(texts) / 2
    assert (
        max(doc_counts.values()) <= 3
        and min(len(split_words(texts[id])) for id in doc_counts) >= 20
    )
