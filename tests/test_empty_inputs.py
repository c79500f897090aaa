"""Tests that empty tables and all-null rows produce well-defined results without errors."""

import pytest

from breachlake.datasets import EXTRACTS
from breachlake.plans.exploration.rankings import sector_attack_rankings_exact
from tests.made_up_tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory):
    """Write one row per extract, with every column null except ``row_no``."""
    return write_tables(
        tmp_path_factory.mktemp("null"),
        {dataset.name: [{"row_no": 1}] for dataset in EXTRACTS},
        files=1,
    )


def test_group_with_null_sector_and_loss_is_included_but_unranked(spark, null_dir):
    assert sector_attack_rankings_exact(spark, null_dir).collect() == [
        (None, None, 0, None, None, None)
    ]
