"""Check queries on the sample tables against reference SQL, tokenizer libraries, brute force or held-out labels."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from breachlake.llm import queries
from tests.comparison import assert_same_rows, run_reference_query, run_sql
from tests.llm.corpus import checksum, documents, reference_token_ids
from tests.llm.test_repeated_passages import brute_force


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents ORDER BY doc_id", sample_dir)
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.page_url_verdicts,
        queries.near_duplicate_documents,
        queries.embedding_duplicates,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_reference_query(query.__name__, sample_dir)
    )


def test_token_counts(spark, sample_dir, texts):
    counts = {
        id: len(reference_token_ids(queries.PIECE_VOCABULARY, text))
        for id, text in texts.items()
    }
    expected = [
        (id, len(texts[id].encode()), count, count > 4096)
        for id, count in counts.items()
    ]
    assert (
        sorted(queries.document_token_counts(spark, sample_dir).collect()) == expected
    )


def test_exported_token_ids(spark, sample_dir, texts):
    token_ids = [
        [*reference_token_ids(queries.BYTE_VOCABULARY, text), 0]
        for text in texts.values()
    ]
    expected = list(
        zip(
            texts,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            map(checksum, token_ids),
        )
    )
    assert sorted(queries.exported_token_ids(spark, sample_dir).collect()) == expected


def test_packed_sequences_contain_all_tokens_with_minimal_padding(
    spark, sample_dir, texts
):
    token_ids = {
        id: [*reference_token_ids(queries.WORD_VOCABULARY, text), 2]
        for id, text in texts.items()
    }
    sequence_lengths = Counter()
    for piece in queries.packed_sequences(spark, sample_dir).collect():
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert (
        sum(length not in (256, 1024, 4096) for length in sequence_lengths.values())
        <= 1
    )


def test_every_source_meets_its_target(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir)
    sources = sorted(
        mix.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    words_per_source = Counter()
    for row in run_reference_query("document_words", sample_dir):
        words_per_source[row["source"]] += len(row["words"])
    assert {row.source: row.source_size for row in sources} == words_per_source
    assert sum(row.target for row in sources) == pytest.approx(words_per_source.total())
    assert [row.target / sources[2].target for row in sources[:4]] == pytest.approx(
        [5, 2, 1, 5]
    )
    assert all(row.taken == round(row.target) for row in sources)


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            id,
            len(texts[id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for id, kept_bytes, spans in brute_force(texts.items(), 50)
    ]
    assert (
        sorted(queries.repeated_passage_removal(spark, sample_dir).collect())
        == expected
    )


def test_fertility_bounds_keep_good_documents_and_reject_most_bad_ones(
    spark, sample_dir
):
    verdicts = queries.document_quality_verdicts(spark, sample_dir)
    expected = run_reference_query("structure_counts", sample_dir)
    assert_same_rows(verdicts.select(*expected[0]), expected)
    labelled = verdicts.where("NOT base_failed").join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.3


def test_classifier_predicts_held_out_quality_labels(spark, sample_dir):
    scores = queries.document_quality_scores(spark, sample_dir).where("held_out")
    labelled = scores.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


@pytest.mark.parametrize(
    "text", [None, "é" * 300_000 + " word" * 400_000], ids=["null", "very long"]
)
def test_queries_handle_single_edge_case_document(spark, tmp_path, text):
    docs = documents(
        spark,
        [(1, text, None, None, None, 1)],
        ", lang string, source string, n_chars long, quality int",
    )
    for table_name in ("documents", "labels"):
        docs.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    document_queries = [
        queries.document_token_counts,
        queries.source_mix,
        queries.repeated_passage_removal,
        queries.document_quality_verdicts,
        queries.near_duplicate_documents,
        queries.document_quality_scores,
        queries.exported_token_ids,
        queries.packed_sequences,
    ]
    for query in document_queries:
        rows = query(spark, str(tmp_path)).collect()
        assert {row.doc_id for row in rows} == {1} and None not in rows[
            0
        ], query.__name__
