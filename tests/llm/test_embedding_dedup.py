import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from breachlake.llm.embedding_dedup import (
    CosineJoinConfig,
    cells_in_range,
    with_embedding_clusters,
)
from breachlake.operators.frames import create_literal_table
from tests.llm.corpus import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, threshold):
    """Return the expected (id, link count, component id, kept flag) for each row."""
    unit_vectors = {}
    for row_idx, (id, vector, label) in enumerate(rows):
        if (
            None not in (id, vector, label)
            and None not in vector
            and 0 < math.hypot(*vector) < math.inf
        ):
            unit_vectors.setdefault((label, len(vector)), {})[row_idx] = np.array(
                vector
            ) / math.hypot(*vector)
    edges = []
    for group in unit_vectors.values():
        members, matrix = list(group), np.array(list(group.values()))
        edges += [
            (members[a], members[b])
            for a, b in np.argwhere(matrix @ matrix.T >= threshold)
            if a != b
        ]
    degrees = Counter(row_idx for row_idx, _ in edges)
    roots = reference_connected_components((rows[a][0], rows[b][0]) for a, b in edges)
    return [
        (id, degrees[row_idx], roots.get(id, id), roots.get(id, id) == id)
        for row_idx, (id, *_) in enumerate(rows)
    ]


def make_clustered_rows():
    """Build clusters with cosine similarities around the threshold, plus duplicate, scaled and invalid vectors."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 20))
    vectors = (
        centroids[rng.integers(0, 12, 400) // rng.integers(1, 4, 400)]
        + rng.normal(0, 0.3, (400, 20))
    ).tolist()
    base_vector = vectors[0]
    invalid_vectors = [
        [value, *base_vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    edge_cases = [None, [], [0.0] * 20, *invalid_vectors, base_vector[:3], [2.0]]
    scaled_vectors = [
        [value * factor for value in base_vector]
        for factor in (1, 1, 1e-200, 1e200, -1)
    ]
    rows = [(id, vector, id % 2) for id, vector in enumerate(vectors)]
    rows += [
        (id, vector, 0)
        for id, vector in enumerate(edge_cases * 2 + scaled_vectors, 1000)
    ]
    return [
        *rows,
        rows[5],
        (7, vectors[8], 0),
        (2000, base_vector, None),
        (2001, base_vector, None),
        (None, base_vector, 0),
    ]


@pytest.mark.parametrize(
    "join",
    [CosineJoinConfig(), CosineJoinConfig(block_dimensions=3, cell_rows=8)],
    ids=["production", "crowded cells"],
)
def test_clusters_match_brute_force(spark, no_broadcasts, join):
    rows = make_clustered_rows()
    vectors = create_literal_table(spark, rows, SCHEMA).withColumns(
        {"kept": lit("x"), "key": lit(1), "id": lit(2)}
    )
    actual = with_embedding_clusters(vectors, join).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert Counter(actual.collect()) == Counter(brute_force(rows, join.threshold))


def test_cells_cover_all_pairs_in_range_and_prune_most_others():
    points = np.random.default_rng(1).normal(size=(1500, 3))
    point_ids, cell_ids, is_home_cell = cells_in_range(points, 0.04, 8, 1.0)
    membership = np.zeros((len(points), 2**8), bool)
    membership[point_ids, cell_ids] = True
    assert point_ids[is_home_cell].tolist() == list(range(len(points)))
    is_candidate = (
        membership[:, cell_ids[is_home_cell]] | membership[:, cell_ids[is_home_cell]].T
    )
    assert (
        is_candidate[np.square(points[:, None] - points).sum(axis=2) <= 0.04].all()
        and is_candidate.mean() < 0.05
    )


def test_empty_input(spark):
    assert (
        with_embedding_clusters(create_literal_table(spark, [], SCHEMA)).collect() == []
    )
