from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from breachlake.llm.arrays import RaggedArray
from breachlake.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from breachlake.llm.quality_classifier import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
)
from breachlake.operators.frames import create_literal_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose

LABEL_SCHEMA = "doc_id long, label int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=6), rng.normal(size=(6, 3)))
    values = rng.random(6)
    pairwise_sum = sum(
        model.factors[a] @ model.factors[b] * values[a] * values[b]
        for a, b in combinations(range(6), 2)
    )
    actual = model.probabilities(
        SparseRows(RaggedArray.of_lists([[], range(6)], np.int32), values)
    )
    assert actual == pytest.approx(
        [0.5, 1 / (1 + np.exp(-model.weights @ values - pairwise_sum))]
    )


def test_feature_interactions_learn_xor():
    features = SparseRows(
        RaggedArray.of_lists([[0, 2], [0, 3], [1, 2], [1, 3]] * 16, np.int32),
        np.ones(128),
    )
    labels = [0, 1, 1, 0] * 16
    model = FactorisationMachine.fit(features, np.array(labels), 4, TrainingConfig())
    assert np.abs(model.probabilities(features) - labels).max() < 0.3


def test_handles_edge_case_rows_and_labels(spark):
    # Every other training text is corrupted with synthetic noise.
    training_rows = [
        (id, generate_prose(id, 60).replace(" ", "$$$ " if id % 2 else " "))
        for id in range(100, 160)
    ]
    rows = [*make_edge_case_rows(), *training_rows, training_rows[0]]
    docs = documents(spark, rows).withColumns(
        {"score": lit("x"), "label": lit(0), "tier": lit(None).cast("int")}
    )
    edge_case_labels = [(100, 1), (5, None), (None, 1), (999, 0)]
    labels = create_literal_table(
        spark,
        [(id, 1 - id % 2) for id in range(100, 140)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    model = fit_quality_model(docs, labels, ["tier"], max_rows=35)
    scored_rows = model.with_scores(docs).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in scored_rows
    )
    assert scores[None] == scores[""]
    assert [round(scores[text]) for _, text in training_rows[40:]] == [1, 0] * 10
    refitted_model = fit_quality_model(
        docs.repartition(5), labels, ["tier"], max_rows=35
    )
    assert (refitted_model.machine.factors == model.machine.factors).all()


def test_save_and_load_preserve_scores(spark, tmp_path):
    docs = documents(
        spark,
        [(id, generate_prose(id, 20 + 40 * (id % 2)), id % 3) for id in range(30)],
        ", tier int",
    )
    model = fit_quality_model(
        docs,
        create_literal_table(spark, [(id, id % 2) for id in range(20)], LABEL_SCHEMA),
        ["tier"],
    )
    save_quality_model(spark, model, str(tmp_path))
    scored_rows = load_quality_model(spark, str(tmp_path)).with_scores(docs).collect()
    assert (
        scored_rows == model.with_scores(docs).collect()
        and len({row.score for row in scored_rows}) == 30
    )


def test_empty_input(spark):
    model = fit_quality_model(
        documents(spark, []), create_literal_table(spark, [], LABEL_SCHEMA)
    )
    assert model.with_scores(documents(spark, [])).collect() == []
    assert model.with_scores(documents(spark, [(1, "text")])).first().score == 0.5
