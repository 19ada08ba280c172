import os

import pytest

from demandcast.operators.trees import TreeSettings
from demandcast.plans import refresh
from demandcast.sources import run_store
from tests.helpers import as_multiset

FEW_TREES = TreeSettings(trees=3)


def test_refresh_twice_gives_the_same_predictions(spark, sf0001, tmp_path):
    work = str(tmp_path / "work")
    first = as_multiset(refresh.run_refresh(spark, sf0001, work, FEW_TREES).collect())
    second = as_multiset(refresh.run_refresh(spark, sf0001, work, FEW_TREES).collect())
    assert first == second and sum(first.values()) > 0
    tags = run_store.read_store_table(spark, os.path.join(work, "run_store"), "run_tags")
    assert tags.where("key = 'batch_id'").select("value").distinct().count() == 2
