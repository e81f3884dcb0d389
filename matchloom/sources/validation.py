"""Row-level validation of source files, performed in the same scan that reads them.

A row is rejected as 'malformed' if it cannot be parsed into columns, or as 'bad_value' if a value cannot be cast to
its declared type or its league or season is null or not a valid partition value. Invalid rows never fail the scan.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from matchloom.scope import SLICE_KEY
from matchloom.sources import formats, layouts
from matchloom.sources.filesystem import StoredFile
from matchloom.sources.layouts import FileLayout

# Strings that exporters use for a null number, boolean or timestamp.
_NULL_LITERALS = ("", "nan", "nat", "null", "none", "<na>")
# Keeps a league or season within the 255-byte directory name limit, even if every byte is escaped.
_MAX_SLICE_BYTES = 80
_PRIMITIVE_TYPES = (StringType, NumericType, BooleanType)


def build_validated_schema(schema: StructType) -> StructType:
    """Build the output schema of `read_validated_rows`."""
    metadata_ddl = "file string, reason string, bad_columns array<string>, landed string, keys array<string>"
    return StructType.fromDDL(metadata_ddl).add("values", schema)


def _cast_from_string(column: Column, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for invalid values.

    Integral types accept '67.0', but '2.5' becomes null instead of being truncated.
    """
    if isinstance(data_type, ArrayType):
        return F.from_json(column, data_type)
    if isinstance(data_type, IntegralType):
        scientific_value = F.when(column.rlike(r"\d[eE]"), column.try_cast("double"))
        exact_integer = F.when(
            (scientific_value % 1 == 0) & (F.abs(scientific_value) < 2**53),
            scientific_value,
        )
        digits = F.regexp_replace(column, r"(?<=\d)\.0*\s*\z", "")
        return F.coalesce(digits.try_cast(data_type), exact_integer.try_cast(data_type))
    return column.try_cast(data_type)


def _read_json_rows(
    spark: SparkSession,
    layout: FileLayout,
    files: Sequence[StoredFile],
    columns: Sequence[str],
) -> DataFrame:
    """Read JSON Lines into the same structure as `layouts.scan_files`, plus each record's `keys`.

    The JSON parser stops after the first value. To detect trailing content, each line is wrapped in an array that
    ends with a sentinel containing the line's hash.
    """
    lines_df = spark.read.text(layouts.get_reader_paths(files)).filter(
        F.col("value").rlike(r"\S")
    )
    sentinel = F.xxhash64("value").cast("string")
    wrapped = F.concat(F.lit("["), "value", F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    # Using a generator ensures each line is parsed only once, regardless of how many columns are extracted.
    parsed = F.explode(
        F.array(F.from_json(wrapped, "array<map<string,string>>"))
    ).alias("items")
    is_single_object = (F.size("items") == 2) & (F.get("items", 1)["end"] == sentinel)
    records_df = lines_df.select(formats.file_uri().alias("file"), "value", parsed)
    records_df = records_df.withColumn(
        "record", F.when(is_single_object, F.get("items", 0))
    )
    records_df = records_df.withColumn(
        "keys", F.transform(F.map_keys("record"), lambda key: F.lower(key))
    )

    def extract_field(name: str) -> Column:
        json_value = formats.get_json_value(F.map_values("record"), name)
        return F.coalesce(json_value, F.lit(dict(layout.folders).get(name))).alias(name)

    malformed = F.when(F.isnull("record"), F.col("value")).alias("malformed")
    row = F.struct(*map(extract_field, columns)).alias("row")
    return records_df.select(
        "file", row, malformed, F.col("value").alias("landed"), "keys"
    )


def _read_tabular_rows(
    spark: SparkSession,
    layout: FileLayout,
    files: Sequence[StoredFile],
    columns: Sequence[str],
) -> DataFrame:
    """Read tabular files, skipping unknown columns that are not string, numeric or boolean.

    Unknown columns are only needed for quarantine records, so an unusual type in one must not fail the read.
    """
    selected_fields = tuple(
        field
        for field in layout.fields
        if field[0] in columns or isinstance(field[1], _PRIMITIVE_TYPES)
    )
    df = layouts.scan_files(
        spark, replace(layout, fields=selected_fields), files, tolerant=True
    )
    raw_record = F.coalesce(
        F.btrim("malformed", F.lit("\r\n")),
        F.to_json("row", {"ignoreNullFields": "false"}),
    )
    return df.withColumns(
        {"landed": raw_record, "keys": F.lit(None).cast("array<string>")}
    )


def read_validated_rows(
    spark: SparkSession,
    layout: FileLayout,
    files: Sequence[StoredFile],
    schema: StructType,
) -> DataFrame:
    """Read and validate files that share a layout, tagging each row with its source `file`.

    Valid rows have `values` cast to `schema`, with nulls for missing columns. Rejected rows have a `reason`,
    `bad_columns` and the original record in `landed`, as raw text or a JSON object. JSON Lines rows also include
    their `keys`.
    """
    df = (_read_json_rows if layout.file_format == "json" else _read_tabular_rows)(
        spark, layout, files, schema.names
    )
    source_types = {field.name: field.dataType for field in df.schema["row"].dataType}

    def as_string(field: StructField) -> Column:
        return F.col("row")[field.name].cast("string")

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        type_matches = source_types[field.name] == field.dataType
        return (
            F.col("row")[field.name]
            if type_matches
            else _cast_from_string(as_string(field), field.dataType)
        )

    def get_name_if_invalid(field: StructField) -> Column:
        value = F.col("values")[field.name]
        if field.name in SLICE_KEY:
            return F.when(
                value.isNull()
                | value.rlike(r"\p{Cntrl}")
                | (F.octet_length(value) > _MAX_SLICE_BYTES),
                field.name,
            )
        return F.when(
            value.isNull() & ~F.lower(F.trim(as_string(field))).isin(*_NULL_LITERALS),
            field.name,
        )

    fields_to_validate = [
        f
        for f in schema
        if f.name in SLICE_KEY or source_types.get(f.name, f.dataType) != f.dataType
    ]
    df = df.withColumn(
        "values", F.struct(*(cast_field(field).alias(field.name) for field in schema))
    )
    bad_columns = F.array_compact(
        F.array(*map(get_name_if_invalid, fields_to_validate))
    )
    df = df.withColumn(
        "bad_columns", F.when(F.isnull("malformed"), bad_columns).otherwise(F.array())
    )
    reason = F.when(F.isnotnull("malformed"), "malformed").when(
        F.size("bad_columns") > 0, "bad_value"
    )
    return df.select(
        "file",
        reason.alias("reason"),
        "bad_columns",
        F.when(reason.isNotNull(), F.col("landed")).alias("landed"),
        "keys",
        F.when(reason.isNull(), F.col("values")).alias("values"),
    )
