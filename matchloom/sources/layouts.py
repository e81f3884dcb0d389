"""Infer each landed file's format and schema from its header or footer, and scan matching files together.

Spark uses one schema per scan and applies CSV schemas by position, so files are grouped by *layout*.
Layout detection reads only the header or footer; the rows are read by native Spark scans.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

from matchloom.operators.reshape import union_all
from matchloom.scope import SLICE_KEY
from matchloom.sources import csv_records, filesystem, formats
from matchloom.sources.filesystem import StoredFile
from matchloom.sources.schemas import quoted

_PARQUET_MAGIC = b"PAR1"
_HEAD_BYTES = 1 << 16
_MAX_FOOTER_BYTES = 1 << 26
# Spark types for unsigned Parquet integers, keyed by bit width.
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}
# Header names are stripped, so the trailing space prevents a name collision.
_CORRUPT_RECORD_COLUMN = "malformed "
_CSV_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
# Outside a file scan, Spark's CSV parser treats this character as a line separator.
_END_OF_RECORD = "\uffff"
# The CSV parser fails at this many fields, and only a file scan reports which file caused the error.
_MAX_CSV_FIELDS = 20_480


@dataclass(frozen=True)
class FileLayout:
    """The format, schema and partition values that files must share to be scanned together.

    `fields` pairs each lowercase column name with its type, or with None if Spark cannot read its values. It is empty
    for JSON lines, which are self-describing. `folders` holds league and season values found only in the path.
    `in_nanoseconds` lists nanosecond timestamp columns, as written by pandas, which Spark can only read as integers.
    """

    file_format: str
    fields: tuple[tuple[str, DataType | None], ...] = ()
    folders: tuple[tuple[str, str], ...] = ()
    in_nanoseconds: frozenset[str] = frozenset()

    @property
    def columns(self) -> list[str]:
        """The names of all data and partition columns."""
        return [name for name, _ in self.fields + self.folders]


def _to_spark_type(arrow_type: pa.DataType) -> DataType | None:
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TO_SPARK_TYPE[arrow_type.bit_width]
    if pa.types.is_null(arrow_type) or pa.types.is_time(arrow_type):
        return None
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    except TypeError:
        return None


def _find_nanosecond_columns(footer: pq.FileMetaData) -> frozenset[str]:
    """Find INT64 nanosecond timestamps. Arrow also reports INT96 as nanoseconds, but Spark reads those natively."""
    int64_columns = {
        column.path for column in footer.schema if column.physical_type == "INT64"
    }
    timestamp_fields = (
        field
        for field in footer.schema.to_arrow_schema()
        if pa.types.is_timestamp(field.type)
    )
    return frozenset(
        field.name.lower()
        for field in timestamp_fields
        if field.type.unit == "ns" and field.name in int64_columns
    )


def _from_nanoseconds(epoch_nanos: Column, data_type: DataType) -> Column:
    """Convert nanoseconds since the Unix epoch to a timestamp, floored to Spark's microsecond precision."""
    epoch_micros = F.call_function("div", epoch_nanos, F.lit(1000)) - (
        epoch_nanos % 1000 < 0
    ).cast("int")
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(epoch_micros)
    return F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast(data_type)
    )


def _read_parquet_footer(spark: SparkSession, file: StoredFile) -> pq.FileMetaData:
    trailer = filesystem.read_tail(spark, file, 8)
    footer_length = int.from_bytes(trailer[:4], "little") + len(trailer)
    if not trailer.endswith(_PARQUET_MAGIC) or footer_length > min(
        file.size, _MAX_FOOTER_BYTES
    ):
        raise ValueError("The file does not end in a Parquet footer; it may be cut off")
    return pq.read_metadata(
        pa.BufferReader(
            _PARQUET_MAGIC + filesystem.read_tail(spark, file, footer_length)
        )
    )


def _parse_csv_header(head: bytes) -> list[str]:
    """Parse column names from the first CSV record, suffixing empty or duplicate names with their index."""
    buffer = io.StringIO(head.decode("utf-8-sig", errors="replace"), newline="")
    names = [
        name.strip().lower() for name in next(filter(None, csv.reader(buffer)), [])
    ]
    if len(head) == _HEAD_BYTES and not buffer.read(1):
        raise ValueError(
            f"The file has no header line in its first {_HEAD_BYTES} bytes"
        )
    return [
        name if name and name not in names[:i] else f"{name}_{i}"
        for i, name in enumerate(names)
    ]


def sniff_format(spark: SparkSession, file: StoredFile) -> str:
    """Detect a file's format from its leading bytes rather than its extension."""
    head = filesystem.read_head(spark, file, 1024)
    if not head:
        raise ValueError("The file is empty")
    if head.startswith(_PARQUET_MAGIC):
        return "parquet"
    return "json" if head.lstrip(b"\xef\xbb\xbf \t\r\n").startswith(b"{") else "csv"


def read_layout(
    spark: SparkSession, file: StoredFile, file_format: str
) -> tuple[FileLayout, int | None]:
    """Return a file's layout and its footer row count, if any. Raise if the header or footer is corrupt."""
    fields, row_count, nanosecond_columns = {}, None, frozenset()
    if file_format == "parquet":
        footer = _read_parquet_footer(spark, file)
        fields = {
            field.name.lower(): _to_spark_type(field.type)
            for field in footer.schema.to_arrow_schema()
        }
        row_count = footer.num_rows
        nanosecond_columns = _find_nanosecond_columns(footer)
    elif file_format == "csv":
        fields = dict.fromkeys(
            _parse_csv_header(filesystem.read_head(spark, file, _HEAD_BYTES)),
            StringType(),
        )
    raw_partitions = dict(
        re.findall(f"/({'|'.join(SLICE_KEY)})=([^/]*)(?=/)", file.path)
    )
    partitions = [
        (name, unquote(value.removeprefix(formats.HIVE_DEFAULT_PARTITION)))
        for name, value in raw_partitions.items()
    ]
    path_only_partitions = tuple(
        partition for partition in partitions if partition[0] not in fields
    )
    return (
        FileLayout(
            file_format, tuple(fields.items()), path_only_partitions, nanosecond_columns
        ),
        row_count,
    )


def group_by_layout(
    file_layouts: Iterable[tuple[StoredFile, FileLayout]],
) -> dict[FileLayout, list[StoredFile]]:
    """Group files by their layout."""
    groups = defaultdict(list)
    for file, layout in file_layouts:
        groups[layout].append(file)
    return groups


def get_reader_paths(files: Iterable[StoredFile]) -> list[str]:
    """Return paths with glob characters escaped so that Spark reads exactly these files."""
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", file.path) for file in files]


def _find_splittable_files(
    spark: SparkSession, files: Sequence[StoredFile]
) -> tuple[set[StoredFile], dict[StoredFile, bytes]]:
    """Find the large CSV files that can safely be split across tasks.

    Return the files with one record per line, and a mapping of files with multiline records to their line endings.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if not (
        large_files := {
            file.uri: file for file in files if file.size > max_partition_bytes
        }
    ):
        return set(), {}
    line = F.col("value")
    is_too_wide = (F.octet_length(line) >= _MAX_CSV_FIELDS) & (
        F.regexp_count(line, F.lit(",")) >= _MAX_CSV_FIELDS
    )
    lines_by_file = spark.read.text(get_reader_paths(large_files.values())).groupBy(
        formats.file_uri().alias("uri")
    )
    stats_df = lines_by_file.agg(
        F.bool_or(~line.rlike(_COMPLETE_RECORD_PATTERN)).alias("has_fragments"),
        F.bool_or(F.col("_metadata.file_block_start") > 0).alias("has_splits"),
        F.bool_or(line.contains(_END_OF_RECORD) | is_too_wide).alias("needs_file_scan"),
    )
    multiline_stats = {
        large_files[stats.uri]: stats
        for stats in stats_df.where("has_fragments").collect()
    }
    line_endings = {
        file: csv_records.detect_line_ending(
            filesystem.read_head(spark, file, _HEAD_BYTES)
        )
        for file, stats in multiline_stats.items()
        if stats.has_splits and not stats.needs_file_scan
    }
    return set(large_files.values()) - set(multiline_stats), {
        file: ending for file, ending in line_endings.items() if ending
    }


def scan_files(
    spark: SparkSession,
    layout: FileLayout,
    files: Sequence[StoredFile],
    tolerant: bool = False,
) -> DataFrame:
    """Scan Parquet or CSV files that share a layout, returning each source `file` and raw values in a `row` struct.

    Corrupt data fails the scan unless `tolerant` is set. In that mode, `malformed` holds the text of CSV records with
    the wrong field count, and a Parquet read stops silently at the corruption, so check its row count against the
    footer. Large CSV files are split across tasks even if they contain quoted newlines.
    """

    def select_output(
        df: DataFrame, values: Iterable[Column], malformed: Column, file: Column
    ) -> DataFrame:
        row = F.struct(
            *values, *(F.lit(value).alias(name) for name, value in layout.folders)
        )
        return df.select(
            file.alias("file"), row.alias("row"), malformed.alias("malformed")
        )

    null_string = F.lit(None).cast("string")
    if layout.file_format == "parquet":
        types = {
            name: data_type
            for name, data_type in layout.fields
            if data_type is not None
        }
        timestamps = {
            name: _from_nanoseconds(quoted(name), types[name])
            for name in layout.in_nanoseconds & types.keys()
        }
        schema = StructType(
            [
                StructField(name, LongType() if name in timestamps else types[name])
                for name in types
            ]
        )
        options = {
            "ignoreCorruptFiles": tolerant,
            "parquet.page.verify-checksum.enabled": tolerant,
        }
        df = (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*get_reader_paths(files))
        )
        return select_output(
            df,
            (timestamps.get(name, quoted(name)).alias(name) for name in types),
            null_string,
            formats.file_uri(),
        )

    names = [name for name, _ in layout.fields]
    options = (
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
        if tolerant
        else {}
    )
    columns = [*names, _CORRUPT_RECORD_COLUMN] if tolerant else names

    def read_csv(csv_files: set[StoredFile], multi_line: bool) -> DataFrame:
        paths = get_reader_paths(sorted(csv_files))
        df = formats.read_csv(
            spark.read,
            paths,
            columns,
            multiLine=multi_line,
            enforceSchema=True,
            **options,
        )
        return select_output(
            df,
            map(quoted, names),
            quoted(_CORRUPT_RECORD_COLUMN) if tolerant else null_string,
            formats.file_uri(),
        )

    def read_records(line_endings: dict[StoredFile, bytes]) -> DataFrame:
        records_df = csv_records.read_records(
            spark, get_reader_paths(line_endings), line_endings
        )
        # Use explode so that each record is parsed only once, however many fields are selected.
        df = records_df.withColumn(
            "parsed", F.explode(F.array(formats.parse_csv("text", columns, **options)))
        )
        malformed = (
            F.when(F.col("parsed")[_CORRUPT_RECORD_COLUMN].isNotNull(), F.col("record"))
            if tolerant
            else null_string
        )
        return select_output(
            df,
            (F.col("parsed")[name].alias(name) for name in names),
            malformed,
            F.col("file"),
        )

    line_splittable, record_splittable = _find_splittable_files(spark, files)
    unsplit_files = set(files) - line_splittable - set(record_splittable)
    scans = [
        read_csv(*scan_args)
        for scan_args in ((line_splittable, False), (unsplit_files, True))
        if scan_args[0]
    ]
    return union_all(
        [*scans, read_records(record_splittable)] if record_splittable else scans
    )
