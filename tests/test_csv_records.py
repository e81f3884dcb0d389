"""Tests that split and unsplit CSV reads return the same rows. All files and malformed records are synthetic."""

import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchloom.sources import filesystem, layouts

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}
VALUES = [
    "",
    '""',
    "Zoë",
    " a ",
    '"a,b"',
    '"a\nb"',
    '"\n\n"',
    '"a\r\nb"',
    '"a ""b""\n,""c"""',
    '",\n,"',
]
STRAY_QUOTES = ['O"Neil', '"Al" Oak', '"Al"Oak"', ' "Al', '"never closed']


def collect_scanned_rows(spark, input_dir, tolerant: bool = True) -> list:
    files = list(filesystem.list_files(spark, str(input_dir)))
    df = layouts.scan_files(
        spark, layouts.read_layout(spark, files[0], "csv")[0], files, tolerant
    )
    return df.select(
        "file", "row", F.btrim("malformed", F.lit("\r\n")), F.spark_partition_id()
    ).collect()


def test_split_read_matches_unsplit_read_for_malformed_multiline_csv(
    spark, configure, tmp_path
):
    rng = random.Random(3)

    def generate_csv(line_ending: str, values: list[str], last_record: str) -> bytes:
        records = [
            ",".join(rng.choices(values, k=rng.choice([3, 3, 3, 3, 0, 2, 4])))
            for _ in range(900)
        ]
        return line_ending.join(["first name,b.c,file", *records, last_record]).encode()

    (tmp_path / "long value.csv").write_bytes(
        generate_csv("\n", VALUES, 'a,b,"' + "a long remark\n" * 700 + '"')
    )
    (tmp_path / "windows.csv").write_bytes(
        b"\xef\xbb\xbf" + generate_csv("\r\n", VALUES, 'a,b,"cut\r\n')
    )
    (tmp_path / "stray.csv").write_bytes(
        generate_csv("\n", VALUES + STRAY_QUOTES, 'a,"cut').replace(b"Zo\xc3", b"Zo")
    )
    unsplit_rows = collect_scanned_rows(spark, tmp_path)
    configure(SMALL_SPLIT_SETTINGS)
    split_rows = collect_scanned_rows(spark, tmp_path)
    assert Counter(row[:3] for row in split_rows) == Counter(
        row[:3] for row in unsplit_rows
    )
    assert max(Counter(row[3] for row in split_rows).values()) < 300


def test_strict_scan_fails_on_malformed_record_in_split_file(
    spark, configure, tmp_path
):
    configure(SMALL_SPLIT_SETTINGS)
    (tmp_path / "fetch.csv").write_text("a,b\n" + '1,"x\ny"\n' * 1000 + "1,2,3\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED"):
        collect_scanned_rows(spark, tmp_path, tolerant=False)
