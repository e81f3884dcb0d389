"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage.

Only a missing path is treated as "not found". All other storage errors propagate.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """File metadata from a directory listing. `uri` has the same format as Spark's `_metadata.file_path`."""

    uri: str
    size: int
    modified: int

    @property
    def path(self) -> str:
        """The file's full path, percent-decoded."""
        return unquote(self.uri)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def is_hidden(name: str) -> bool:
    """Return whether Spark skips a file or directory with this name as a marker or in-progress write."""
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(f"org.apache.hadoop.{name}", spark._jvm._gateway_client)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to the URI format used by `list_files`. The path does not have to exist."""
    return (
        _get_hadoop_class(spark, "fs.Path")(qualify_path(spark, path))
        .toUri()
        .toString()
    )


def list_files(
    spark: SparkSession, root: str, with_hidden: bool = True
) -> Iterator[StoredFile]:
    """Yield the file at `root`, or all files under it recursively. Directories are listed lazily, one at a time."""
    fs, hadoop_path = _get_fs_and_path(spark, root)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {root}")
    pending_dirs = [hadoop_path]
    path_class = _get_hadoop_class(spark, "fs.Path")
    while pending_dirs:
        for entry in fs.listStatus(pending_dirs.pop()):
            path = entry.getPath().toString()
            if not with_hidden and is_hidden(path.rpartition("/")[2]):
                continue
            if entry.isDirectory():
                pending_dirs.append(path_class(path))
            else:
                yield StoredFile(
                    path_class(path).toUri().toString(),
                    entry.getLen(),
                    entry.getModificationTime(),
                )


def read_head(spark: SparkSession, file: StoredFile, length: int) -> bytes:
    """Read up to `length` bytes from the start of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _get_fs_and_path(spark, file.path)
    codec = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        if codec is None:
            return bytes(stream.readNBytes(length))
        with closing(codec.createInputStream(stream)) as decompressed_stream:
            return bytes(decompressed_stream.readNBytes(length))


def read_tail(spark: SparkSession, file: StoredFile, length: int) -> bytes:
    """Read up to `length` bytes from the end of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, file.path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(file.size - length, 0))
        return bytes(stream.readNBytes(length))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content), 0, len(content))


def copy(spark: SparkSession, file: StoredFile, target: str) -> StoredFile:
    """Stream a copy of `file` to `target`, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, file.path)
    _get_hadoop_class(spark, "fs.FileUtil").copy(
        fs, hadoop_path, *_get_fs_and_path(spark, target), False, False, fs.getConf()
    )
    return next(list_files(spark, target))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent` and delete it recursively on exit."""
    path = f"{parent}/staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Persist a boolean across job runs as a marker file: one byte for True, empty for False."""
    write_bytes(spark, path, b"1" if value else b"")


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Return the value last written to `path` by `set_flag`, or False if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def list_data_dirs(spark: SparkSession, root: str, depth: int) -> list[tuple[str, ...]]:
    """List the non-empty directories `depth` levels below `root`, as tuples of relative path components.

    Hidden entries are skipped. The cost scales with the number of directories, not files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, root)

    def walk(
        directory: JavaObject, path_parts: tuple[str, ...]
    ) -> list[tuple[str, ...]]:
        data_dirs = []
        for entry in fs.listStatus(directory):
            child = entry.getPath()
            name = child.getName()
            if is_hidden(name):
                continue
            if len(path_parts) == depth:
                return [path_parts]
            if not entry.isDirectory():
                raise NotADirectoryError(
                    f"Expected a partition folder at {child.toString()}"
                )
            data_dirs += walk(child, (*path_parts, name))
        return data_dirs

    return walk(hadoop_path, ()) if fs.exists(hadoop_path) else []


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or a non-empty directory, ignoring markers and in-progress writes."""
    return bool(list_data_dirs(spark, path, depth=0))
