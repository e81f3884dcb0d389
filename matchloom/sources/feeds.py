"""Readers for the landing zone, which holds provider feeds and manually maintained lookup tables."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from matchloom.operators.reshape import union_all
from matchloom.scope import SLICE_KEY
from matchloom.session import run_concurrently, create_small_df
from matchloom.sources import filesystem, formats, layouts
from matchloom.sources.formats import FILE_FORMATS
from matchloom.sources.schemas import FEED_SCHEMAS, align_to_schema, cast_column

# Above this file count, comparing a feed's Parquet footers is faster on executors than on the driver.
_MAX_DRIVER_FILES = 32


@dataclass(frozen=True)
class LandingZone:
    """A directory that stores each feed as a file or subdirectory named `<feed>.<parquet|json|csv>`.

    A feed may have files in multiple formats and with different schemas; all of them are read.
    League and season come from data columns or from `league=.../season=...` partition directories.
    """

    spark: SparkSession
    folder: str

    def has(self, feed: str) -> bool:
        """Return whether the feed has any data files."""
        return any(
            filesystem.has_data(self.spark, self._path(feed, file_format))
            for file_format in FILE_FORMATS
        )

    def read(self, feed: str) -> DataFrame:
        """Read a feed with its declared schema. Names match case-insensitively, and missing columns are null."""
        schema, dfs = FEED_SCHEMAS[feed], []
        for file_format, path in self._landed(feed).items():
            if file_format == "parquet" and self._has_declared_types(path, schema):
                dfs.append(self.spark.read.schema(schema).parquet(path))
            elif file_format == "json":
                dfs.append(formats.parse_json_lines(self.spark.read.text(path), schema))
            else:
                dfs.extend(self._parts(path, file_format))
        return union_all(
            [align_to_schema(df, schema) for df in dfs]
            or [create_small_df(self.spark, [], schema)]
        )

    def read_as_landed(self, feed: str) -> DataFrame:
        """Read every column found in any of the feed's files, with lowercase names, for column audits.

        In a Parquet-only feed, a column other than league or season keeps its type if all files agree on it.
        All other columns are cast to their declared type, or to string if undeclared.
        """
        paths_by_format, dfs = self._landed(feed), []
        for file_format, path in paths_by_format.items():
            if file_format == "json":
                lines_df = self.spark.read.text(path)
                keys = dict.fromkeys(
                    [
                        *formats.collect_json_keys(lines_df),
                        *(name for name in SLICE_KEY if name in lines_df.columns),
                    ]
                )
                dfs.append(
                    formats.parse_json_lines(
                        lines_df,
                        StructType([StructField(k, StringType()) for k in keys]),
                    )
                )
            elif file_format == "parquet" and self._common_types(path):
                dfs.append(self.spark.read.parquet(path, mergeSchema=True))
            else:
                dfs.extend(self._parts(path, file_format))
        declared_types = {field.name: field.dataType for field in FEED_SCHEMAS[feed]}
        source_types = defaultdict(set)
        for field in (field for df in dfs for field in df.schema):
            source_types[field.name.lower()].add(field.dataType)

        def cast_to_common_type(field: StructField) -> Column:
            name = field.name.lower()
            keeps_type = (
                list(paths_by_format) == ["parquet"]
                and len(source_types[name]) == 1
                and name not in SLICE_KEY
            )
            data_type = (
                field.dataType if keeps_type else declared_types.get(name, StringType())
            )
            return cast_column(field, data_type, strict=False).alias(name)

        return union_all(
            [df.select(*map(cast_to_common_type, df.schema)) for df in dfs]
            or [self.read(feed)]
        )

    def stream(self, feed: str, *extra_feeds: str, files_per_batch: int) -> DataFrame:
        """Read `feed` and any `extra_feeds` that share its schema as a single stream across all file formats.

        The extra feeds do not have to exist yet. A stream cannot group incoming files by layout, so all CSV files
        of a feed must match the first file's header, or the declared columns if there are no files yet. A different
        header fails the stream, as does a Parquet column whose type differs from the declared type.
        """
        self._landed(feed)
        schema = FEED_SCHEMAS[feed]

        def read_feed_stream(name: str, file_format: str) -> DataFrame:
            reader = self.spark.readStream
            path = self._path(name, file_format)
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
            if filesystem.is_directory(self.spark, path):
                reader = reader.option("basePath", path)
            # Unlike a plain path, a glob may refer to a single file or to a path that does not exist yet.
            pattern = self._path("{" + name + "}", file_format)
            if file_format == "parquet":
                return align_to_schema(reader.schema(schema).parquet(pattern), schema)
            if file_format == "json":
                return formats.parse_json_lines(reader.text(pattern), schema)
            has_files = filesystem.has_data(self.spark, path)
            columns = (
                self.spark.read.csv(path, header=True, escape='"').columns
                if has_files
                else schema.names
            )
            return align_to_schema(formats.read_csv(reader, pattern, columns), schema)

        return union_all(
            read_feed_stream(name, file_format)
            for name in (feed, *extra_feeds)
            for file_format in FILE_FORMATS
        )

    def _path(self, name: str, file_format: str) -> str:
        return f"{self.folder}/{name}.{file_format}"

    def _landed(self, feed: str) -> dict[str, str]:
        paths = {
            file_format: self._path(feed, file_format) for file_format in FILE_FORMATS
        }
        if existing_paths := {
            file_format: path
            for file_format, path in paths.items()
            if filesystem.exists(self.spark, path)
        }:
            return existing_paths
        raise FileNotFoundError(f"Feed {feed} has not landed in {self.folder}")

    def _common_types(self, path: str) -> dict[str, str] | None:
        """Return column types from the Parquet footers at `path`, or None if the files cannot share a scan."""
        files = list(
            islice(
                filesystem.list_files(self.spark, path, with_hidden=False),
                _MAX_DRIVER_FILES + 1,
            )
        )
        if len(files) > _MAX_DRIVER_FILES:
            try:
                merged_df = self.spark.read.parquet(
                    path, mergeSchema=True, recursiveFileLookup=True
                )
            except (Py4JJavaError, PySparkException):
                # The per-layout fallback resolves schema conflicts, and any other error will resurface there.
                return None
            return {name.lower(): data_type for name, data_type in merged_df.dtypes}
        file_layouts = {
            layouts.read_layout(self.spark, file, "parquet")[0]
            for file in files
            if file.size
        }
        if any(layout.in_nanoseconds for layout in file_layouts):
            return None
        fields = {
            (name, dtype.simpleString() if dtype else "void")
            for layout in file_layouts
            for name, dtype in layout.fields
        }
        return dict(fields) if len(dict(fields)) == len(fields) else None

    def _has_declared_types(self, path: str, schema: StructType) -> bool:
        source_types = self._common_types(path)
        declared_types = {field.name: field.dataType.simpleString() for field in schema}
        return source_types is not None and all(
            declared_types.get(name, dtype) == dtype
            for name, dtype in source_types.items()
        )

    def _parts(self, path: str, file_format: str) -> list[DataFrame]:
        """Return one DataFrame per distinct layout among the Parquet or CSV files at `path`."""
        files = [
            file
            for file in filesystem.list_files(self.spark, path, with_hidden=False)
            if file.size
        ]
        file_layouts = run_concurrently(
            self.spark,
            lambda file: layouts.read_layout(self.spark, file, file_format)[0],
            files,
        )
        groups = layouts.group_by_layout(zip(files, file_layouts)).items()
        return [
            layouts.scan_files(self.spark, layout, group_files).select("row.*")
            for layout, group_files in groups
            if layout.fields
        ]


def read_feeds(spark: SparkSession, landing_dir: str, *feeds: str) -> list[DataFrame]:
    """Read multiple feeds from a landing directory and return them in the given order."""
    return [LandingZone(spark, landing_dir).read(feed) for feed in feeds]
