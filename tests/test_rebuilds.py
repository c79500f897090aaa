"""Tests for jobs that rebuild layers and models from changed inputs, using reference SQL over the same inputs."""

from collections import Counter
from hashlib import md5
from statistics import fmean

import numpy as np
import pytest

from breachlake.datasets import DELIVERIES, FINANCIAL, INCIDENTS, KEY, LABEL, MARKET
from breachlake.plans.gold.rebuild import schema_driven_gold
from breachlake.plans.gold.recipes import NOMINAL_COLUMNS
from breachlake.plans.modelling.evaluation import tree_cross_validation
from breachlake.plans.silver.refresh import silver_from_deliveries
from breachlake.sources.lake import BRONZE, SILVER, Lake
from tests.brute_force import read_deliveries
from tests.comparison import run_reference_query, records
from tests.made_up_tables import FEED_START, write_tables


def test_undeclared_columns_are_preserved_without_name_collisions(spark, tmp_path):
    csv_inputs = [
        (
            INCIDENTS,
            "incident_id,Is New,dataset,direct_loss_usd,flag_ransomware,*\nA, maybe,d,own,1,x\nB\n",
        ),
        (INCIDENTS, "desk\n"),
        (FINANCIAL, "incident_id,desk,direct_loss_usd\nA,7,1.5\n"),
        (MARKET, "incident_id,desk,desk2\nA,8,9\n"),
    ]
    files = [
        (n, dataset.name, f"{n}.csv", FEED_START, text)
        for n, (dataset, text) in enumerate(csv_inputs)
    ]
    source_dir = write_tables(
        tmp_path,
        {DELIVERIES.name: [dict(zip(DELIVERIES.columns, file)) for file in files]},
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    silver_df = silver_from_deliveries(spark, source_dir, lake.root)
    extra_values = [
        "dataset=d",
        "desk2=9",
        "desk_fin=7",
        "desk_mkt=8",
        "direct_loss_usd=own",
        "is_new= maybe",
    ]
    actual = silver_df.select(KEY, "flag_ransomware", "direct_loss_usd", "extra_values")
    assert sorted(actual.collect()) == [("A", 0, 1.5, extra_values), ("B", 0, None, [])]
    assert all(
        "is_new" in lake.read(layer, INCIDENTS.name).columns
        for layer in (BRONZE, SILVER)
    )


def test_cross_validation_evaluates_each_fold_with_model_fit_on_other_folds(
    spark, awkward_dir, tmp_path
):
    results = tree_cross_validation(spark, awkward_dir, str(tmp_path)).collect()
    train_keys = {
        row[KEY]
        for row in run_reference_query("stratified_split", awkward_dir)
        if row["split"] == "train"
    }
    rows = [
        row
        for row in run_reference_query("labelled_incidents", awkward_dir)
        if row[KEY] in train_keys
    ]
    label_counts = Counter()
    for row in sorted(
        rows,
        key=lambda row: (md5(f"{row[KEY] or ''}:42".encode()).digest(), row["row_no"]),
    ):
        row["fold"] = label_counts[row[LABEL]] % 5
        label_counts[row[LABEL]] += 1
    for result in results:
        val_labels = [row[LABEL] for row in rows if row["fold"] == result.fold]
        train_rows = [row for row in rows if row["fold"] != result.fold]
        q1, q3 = np.nanquantile(
            np.array([row["company_revenue_usd"] for row in train_rows], float),
            [0.25, 0.75],
        )
        num_features = 17 + sum(
            len({row[name] for row in train_rows}) - 1 for name in NOMINAL_COLUMNS
        )
        assert result[2:7] == pytest.approx(
            (
                len(train_rows),
                num_features,
                q3 + 1.5 * (q3 - q1),
                len(val_labels),
                sum(val_labels),
            )
        )
        assert result.mean_f1 == fmean(
            other.f1 for other in results if other.model == result.model
        )
    best_model = max(
        results, key=lambda result: (result.mean_f1, "depth_3" in result.model)
    ).model
    assert len(results) == 10 and {
        result.model for result in results if result.is_best
    } == {best_model}
    assert (
        tmp_path / "reports" / "cross_validation_choice.txt"
    ).read_text().strip() == best_model


@pytest.mark.parametrize(
    "job", [silver_from_deliveries, tree_cross_validation, schema_driven_gold]
)
def test_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {}, files=1)).collect() == []
