"""File and directory operations on any Hadoop file system that Spark is configured to access."""

import json
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_OPENING_BYTES = 64
_CHECKPOINT_FILES = (
    "org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager"
)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a location with its scheme and host so it resolves identically on every node."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_absent(spark: SparkSession, location: str) -> None:
    """Fail fast with ``FileExistsError`` if the output location already exists."""
    if exists(spark, location):
        raise FileExistsError(f"{location} already exists")


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if one path contains the other, as overwriting the output would modify the source."""
    outer, inner = sorted(
        f"{qualify_path(spark, location)}/" for location in (source, output)
    )
    if inner.startswith(outer):
        raise ValueError(f"the output {output} overlaps its input {source}")


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output directory for tasks to use. It must not exist yet."""
    require_absent(spark, folder)
    return qualify_path(spark, folder)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names, sorted; empty if missing. Names must not contain commas."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch all paths as a single string to avoid a Py4J round trip per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    names = listing.replace(f"{fs.makeQualified(path).toString()}/", "")
    return sorted(name.rpartition("/")[2] for name in names.split(",") if name)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not exist."""
    require_absent(spark, target)
    fs, path = resolve_hadoop_path(spark, source)
    if not fs.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _read_bytes(fs: JavaObject, path: JavaObject, size: int) -> bytes:
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, pattern: str) -> bytes:
    """Read the first bytes of one data file at or under a path or glob; empty if there is none."""
    fs, path = resolve_hadoop_path(spark, pattern)
    stack = [iter(fs.globStatus(path) or ())]
    while stack:
        if (status := next(stack[-1], None)) is None:
            stack.pop()
        elif status.getPath().getName().startswith(("_", ".")):
            continue
        elif status.isDirectory():
            stack.append(iter(fs.listStatus(status.getPath())))
        elif status.getLen():
            return _read_bytes(fs, status.getPath(), _OPENING_BYTES)
    return b""


def read_metadata(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read the JSON metadata written by ``write_note``, or return an empty dict if it is missing."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return {}
    return json.loads(_read_bytes(fs, path, fs.getFileStatus(path).getLen()))


def write_note(spark: SparkSession, location: str, note: dict[str, Any]) -> None:
    """Write a small JSON metadata file atomically, using Spark's checkpoint file manager."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.mkdirs(path.getParent())
    manager = _get_java_class(spark, _CHECKPOINT_FILES).create(
        path, spark._jsc.hadoopConfiguration()
    )
    stream = manager.createAtomic(path, True)
    stream.write(json.dumps(note).encode())
    stream.close()
