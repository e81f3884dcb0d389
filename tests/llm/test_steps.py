"""Tests for the DataFrame helpers shared by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from matchloom.llm.steps import (
    bounded_sample,
    checkpoint_and_release_shuffle,
    with_running_total,
)
from matchloom.session import get_shared_dir
from tests.support import collect_sorted_rows


def test_checkpoint_writes_to_shared_dir_and_preserves_config(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    original_value = spark.conf.get(config_key)
    checkpointed_df = checkpoint_and_release_shuffle(
        spark.range(100).groupBy(F.col("id") % 7).count()
    )
    assert (
        set(shared_dir.rglob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 7
    )
    with pytest.raises(Exception, match="executor lost"):
        checkpoint_and_release_shuffle(
            spark.range(1).select(F.raise_error("executor lost"))
        )
    assert spark.conf.get(config_key) == original_value


def test_running_total_spans_range_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(1000).withColumn("is_hot", F.col("id") >= 10)
    totals_df = with_running_total(
        skewed_df, "total", F.col("id"), ["id"], by=["is_hot"]
    )
    assert collect_sorted_rows(totals_df, "id", "total") == [
        (n, sum(range(10 * (n >= 10), n + 1))) for n in range(1000)
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_rows(bounded_sample(spark.range(5000), "id", 200, seed=1))
    assert 150 < len(sample) <= 200
    assert (
        collect_sorted_rows(
            bounded_sample(spark.range(5000).repartition(3), "id", 200, seed=1)
        )
        == sample
    )
    assert bounded_sample(spark.range(200), "id", 200, seed=1).count() == 200
