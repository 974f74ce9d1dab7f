"""Test the helpers that run NumPy code in Spark tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardlake.llm import tasks


@pytest.mark.parametrize("fan_in", [2, 64])
def test_tree_sum_is_independent_of_fan_in(spark, monkeypatch, fan_in):
    monkeypatch.setattr(tasks, "_FAN_IN", fan_in)
    df = spark.range(1000, numPartitions=9)
    sums = tasks.tree_sum(
        df, lambda batch: np.array([len(batch), np.int64(batch[0]).sum()]), (2,)
    )
    assert sums.tolist() == [1000, 499_500]


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = session.range(400).select(F.floor(F.sqrt("id")).alias("root"))
    sizes_df = tasks.map_groups(
        df, "root", lambda group: {"size": [len(group)]}, "size long"
    )
    assert collect_sorted_rows(sizes_df) == [(2 * root + 1,) for root in range(20)]
