import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from breachlake.llm import components
from breachlake.llm.jaccard_join import (
    JaccardJoinConfig,
    cluster_near_duplicates,
    without_near_duplicates,
)
from breachlake.llm.queries import NEAR_DUPLICATE_CONFIG
from breachlake.llm.shingles import (
    BitmapSignatures,
    build_bitmap_signatures,
    intersection_size,
    build_shingle_sets,
)
from breachlake.operators.frames import create_literal_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    reference_connected_components,
    split_words,
)


def brute_force(rows, config):
    """Return the expected (id, shingle count, link count if enabled, component id) for each row."""
    ids, shingle_sets = [id for id, _ in rows], []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + config.shingle_words]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(
            (row_idx for row_idx, id in enumerate(ids) if id is not None), 2
        )
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap >= config.threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    degrees = Counter(chain(*edges))
    roots = reference_connected_components((ids[a], ids[b]) for a, b in edges)
    return [
        (
            id,
            len(shingle_sets[row_idx]),
            *[degrees[row_idx]] * config.count_links,
            roots.get(id, id),
        )
        for row_idx, id in enumerate(ids)
    ]


def make_near_duplicate_rows():
    """Build clusters of incrementally edited texts, prefixes around the threshold, a shared passage and duplicates."""
    rng, texts = random.Random(0), []
    for cluster_idx, (length, num_variants) in enumerate(
        [(12, 6), (60, 25), (150, 60), (1500, 6)]
    ):
        variants = [split_words(generate_prose(200 + cluster_idx, length))]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = [f"new{rng.random()}"]
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        " ".join(f"w{word_idx}" for word_idx in range(length))
        for length in (67, 84, 92, 102, 104, 114, 130, 170)
    ]
    texts += [
        generate_prose(300, 80) + generate_prose(seed, seed % 25)
        for seed in range(400, 440)
    ]
    texts += [
        generate_prose(500, 40),
        generate_prose(500, 40).upper(),
        "ONE",
        "two words",
        "words two",
        "a " * 7,
        "A " * 6,
    ] * 3
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(3000),
        *enumerate(texts, 100),
        (None, texts[0]),
        (100, texts[1]),
    ]


def test_signatures_give_upper_bound_on_overlap():
    shingle_sets = build_shingle_sets(
        pa.array([text for _, text in make_near_duplicate_rows() if split_words(text)]),
        3,
    )
    left, right = np.triu_indices(len(shingle_sets), 1)
    hamming_distances = BitmapSignatures(
        build_bitmap_signatures(shingle_sets, Fraction(4, 5))
    ).differing_bits(left, right)
    overlaps = np.array(
        [
            intersection_size(shingle_sets[a], shingle_sets[b])
            for a, b in zip(left, right)
        ]
    )
    assert (
        2 * overlaps
        <= shingle_sets.lengths[left] + shingle_sets.lengths[right] - hamming_distances
    ).all()


@pytest.mark.parametrize(
    "join",
    [
        NEAR_DUPLICATE_CONFIG,
        JaccardJoinConfig(
            count_links=True, tile_shingles=3000, common_shingles=200, hot_documents=30
        ),
    ],
    ids=["production", "crowded tiles"],
)
def test_clusters_match_brute_force(spark, no_broadcasts, join):
    rows = make_near_duplicate_rows()
    docs = documents(spark, rows).withColumns({"component_id": lit("x"), "id": lit(0)})
    assert Counter(cluster_near_duplicates(docs, join).collect()) == Counter(
        brute_force(rows, join)
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 100)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, generate_prose(2, 100)),
        (6, None),
        (7, None),
        (None, text),
    ]
    deduplicated = without_near_duplicates(
        documents(spark, rows).withColumn("count", lit(1))
    )
    assert Counter(deduplicated.collect()) == Counter(
        (*row, 1) for row in [rows[0], *rows[3:]]
    )


@pytest.mark.parametrize("few_links", [components.FEW_LINKS, 0])
def test_connected_components_on_path_and_star_graphs(
    spark, either_scale, monkeypatch, few_links
):
    monkeypatch.setattr(components, "FEW_LINKS", few_links)
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    actual = components.connected_components(
        create_literal_table(spark, edges, "id long, partner long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
