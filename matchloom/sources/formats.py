"""Read files into one declared schema despite missing, reordered or differently cased columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from matchloom.scope import SLICE_KEY

FILE_FORMATS = ("parquet", "json", "csv")

# Spark writes empty-string partition values under this name and reads them back as null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# What Spark's JSON parser returns when it reads unquoted non-finite literals as strings.
_NON_FINITE_LITERALS = ('"NaN"', '"Infinity"', '"-Infinity"')

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    # Fail on a header mismatch instead of silently misreading the file.
    "enforceSchema": False,
    # A non-empty null marker preserves quoted empty strings, while unquoted empty fields remain null.
    "nullValue": "\0",
}


def file_uri() -> Column:
    """Return the URI of each row's source file."""
    return F.col("_metadata.file_path")


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    columns: Sequence[str],
    **options: object
) -> DataFrame:
    """Read CSV files as strings. All files must have these `columns`, as Spark applies a CSV schema by position."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return reader.schema(schema).options(**(_CSV_OPTIONS | options)).csv(paths)


def parse_csv(
    record: Column | str, columns: Sequence[str], **options: object
) -> Column:
    """Parse a CSV record into a struct of strings, using the same parsing options as `read_csv`."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    csv_options = {
        key: str(value)
        for key, value in (_CSV_OPTIONS | options | {"header": False}).items()
    }
    return F.from_csv(record, F.lit(schema.json()), csv_options)


def get_json_value(values: Column | str, key: str) -> Column:
    """Look up `key` in the parallel `keys` column and `values` array. Unquoted NaN and Infinity become null."""
    value = F.get(values, F.array_position("keys", key).cast("int") - 1)
    return F.when(~value.isin(*_NON_FINITE_LITERALS), value)


def _parse_json_entries(lines_df: DataFrame) -> DataFrame:
    partition_columns = [name for name in lines_df.columns if name in SLICE_KEY]
    record = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    records_df = lines_df.filter(F.trim("value") != "").select(
        *partition_columns, record.alias("record")
    )
    return records_df.select(
        *partition_columns,
        F.transform(F.map_keys("record"), lambda key: F.lower(key)).alias("keys"),
        F.map_values("record").alias("texts"),
    )


def collect_json_keys(lines_df: DataFrame) -> list[str]:
    """Collect the distinct top-level keys of the JSON lines, lowercased and sorted."""
    return sorted(
        key
        for (key,) in _parse_json_entries(lines_df)
        .select(F.explode("keys"))
        .distinct()
        .collect()
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines into `schema`. Each line is read as a map because Spark's JSON reader is case-sensitive."""

    def parse_field(field: StructField) -> Column:
        if field.name in SLICE_KEY and field.name in lines_df.columns:
            return F.col(field.name).cast(field.dataType)
        raw_value = get_json_value("texts", field.name)
        is_array = isinstance(field.dataType, ArrayType)
        return (
            F.from_json(raw_value, field.dataType)
            if is_array
            else raw_value.cast(field.dataType)
        ).alias(field.name)

    return _parse_json_entries(lines_df).select(*map(parse_field, schema))
