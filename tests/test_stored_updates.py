"""Reports from stored layers, and layers brought up to date without a whole build."""

import datetime as dt
import os

import pytest
from compare import diff
from txnrisk.operators.cleaning import clean_transactions
from txnrisk.sources import layers, storage


def test_only_intermediates_of_the_block_are_released(spark):
    folder = f"{storage.shared_root(spark)}/txnrisk"
    earlier = storage.cut_lineage(spark.range(3), "kept")
    names = set(os.listdir(folder))
    with storage.release_intermediates(spark):
        assert storage.cut_lineage(spark.range(5), "released").count() == 5
        assert len(set(os.listdir(folder)) - names) == 1
    assert set(os.listdir(folder)) == names and earlier.count() == 3
