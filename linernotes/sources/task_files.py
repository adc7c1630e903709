"""Executor-side file I/O on shared storage."""

import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle by value so executors can run these functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop location, which is not percent-encoded."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@"))


@contextmanager
def created(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and move it to ``location`` on success.

    A failed task leaves at most a hidden temporary file, and its retry starts a new one.
    """
    fs, path = _resolve_arrow_path(location)
    parent, _, name = path.rpartition("/")
    fs.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def open_input_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_arrow_path(location)
    return fs.open_input_file(path)
