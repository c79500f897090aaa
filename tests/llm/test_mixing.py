import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from breachlake.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    sample_slot_counts,
    permute_indexes,
    plan_mix,
    repeating_weights,
)
from breachlake.llm.queries import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_rows, split_words

SMALL_MIXING_CONFIG = MixConfig(block_words=16, shard_blocks=3)
WEIGHTS = repeating_weights(5, 2, 1)


def make_numbered_corpus():
    """Build rows of unique words prefixed with their document id. Source 'a' is small and 'B' is the largest."""
    sources = ["B"] * 40 + ["a"] * 2 + ["é"] * 20 + [None] * 20
    return [
        (id, " ".join(f"{id}:{word_idx}" for word_idx in range(id * 7 % 150)), source)
        for id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 64, 1000])
def test_each_key_gives_a_permutation(count):
    permutations = [
        permute_indexes(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        )
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert count < 64 or (permutations[0] == permutations[1]).mean() < 0.1


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    targets = compute_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 1.0, 3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_shard_counts_are_multinomial():
    rng = np.random.default_rng(0)
    counts = np.array(
        [sample_slot_counts(np.array([7000, 3000]), 100, rng)[0] for _ in range(2000)]
    )
    assert (counts.mean(), counts.var()) == pytest.approx((70, 21), rel=0.1)
    assert sample_slot_counts(np.array([1, 0, 4]), 5, rng).tolist() == [1, 0, 4]


def test_word_counts_documents_and_blocks_are_consistent(spark):
    docs = documents(spark, make_numbered_corpus(), ", source string").withColumns(
        {"spans": lit(1), "start": lit("x")}
    )
    mix = plan_mix(docs, WEIGHTS, SMALL_MIXING_CONFIG)
    sampled_counts = mix.taken().collect()
    mixed_docs = mix.documents()
    blocks = mix.blocks().collect()
    word_counts = Counter(
        word for row in mixed_docs.collect() for word in split_words(row.text)
    )
    assert mixed_docs.dtypes == docs.dtypes
    assert word_counts == Counter(
        word for block in blocks for text in block.texts for word in split_words(text)
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in sampled_counts})
    assert max(word_counts.values()) == 3 and all(
        row.taken == 3 * row.size for row in sampled_counts if row.source == "a"
    )
    for source, target in {row.source: row.target for row in sampled_counts}.items():
        assert sum(
            row.taken for row in sampled_counts if row.source == source
        ) == round(target)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert sum(len(split_words(" ".join(block.texts))) != 16 for block in blocks) <= 9
    assert Counter(
        plan_mix(docs.repartition(5), WEIGHTS, SMALL_MIXING_CONFIG).taken().collect()
    ) == Counter(sampled_counts)
    assert Counter(
        plan_mix(docs, WEIGHTS, replace(SMALL_MIXING_CONFIG, seed=1)).taken().collect()
    ) != Counter(sampled_counts)


def test_text_column_is_shuffled_once(spark, sample_dir, no_broadcasts, capsys):
    plan_mix(read_corpus_table(spark, sample_dir), WEIGHTS).documents().explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput.* text#", capsys.readouterr().out)) == 1


def test_fully_sampled_edge_case_rows_preserve_text(spark):
    rows = make_edge_case_rows()
    mix = plan_mix(
        documents(spark, rows).withColumn("source", lit(None).cast("string")),
        WEIGHTS,
        MixConfig(share=2),
    )
    expected = Counter(
        (id, len(split_words(text)), 2 * len(split_words(text))) for id, text in rows
    )
    assert Counter(mix.taken().select("doc_id", "size", "taken").collect()) == expected
    assert Counter(mix.documents().drop("source").collect()) == Counter(
        row for row in rows * 2 if split_words(row[1])
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_input(spark, rows):
    mix = plan_mix(documents(spark, rows, ", source string"), WEIGHTS)
    assert [(row.target, row.taken) for row in mix.taken().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.documents().collect() == []
