"""Test that partitioned writes avoid buffering a task's rows in memory and restore the session config."""

import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from matchloom.session import MAX_FILE_WRITERS_KEY, unsorted_writes
from matchloom.storage.tables import PartitionedTable
from tests.support import collect_sorted_rows, list_data_files

SCHEMA = "id bigint, season string"


def test_write_starts_before_task_consumes_all_input(spark, tmp_path):
    path = str(tmp_path / "events")

    def generate_batches(batches):
        list(batches)
        for _ in range(4):
            yield pa.record_batch(
                {"id": range(30_000), "season": ["2023", "2021", "2022"] * 10_000}
            )
        deadline = time.monotonic() + 30
        while (
            file_count := len(list(Path(path).rglob("*.parquet")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"id": [file_count], "season": ["files begun"]})

    table = PartitionedTable(spark, path, StructType.fromDDL(SCHEMA), ["season"])
    table.replace_partitions(
        spark.range(1, numPartitions=1).mapInArrow(generate_batches, SCHEMA)
    )
    assert collect_sorted_rows(table.read_partitions([("files begun",)]), "id") == [
        (3,)
    ]
    assert (table.read().count(), len(list_data_files(path))) == (120_001, 4)


def test_writes_all_partitions_when_file_writer_limit_is_exceeded(spark, tmp_path):
    df = spark.range(400, numPartitions=1).selectExpr("id", "string(id % 40) AS season")
    table = PartitionedTable(
        spark, str(tmp_path / "events"), StructType.fromDDL(SCHEMA), ["season"]
    )
    table.replace_partitions(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert len(list_data_files(table.path)) == 40


def test_restores_config_after_last_write_and_respects_session_override(
    spark, configure
):
    with pytest.raises(OSError), unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(MAX_FILE_WRITERS_KEY)) > 0
        raise OSError
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    configure({MAX_FILE_WRITERS_KEY: "0"})
    with unsorted_writes(spark):
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"
