"""Binary file I/O on shared storage for Spark tasks, and path resolution for tokenizer files."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from feedledger.sinks.locations import Folder


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


def resolve_new_directory(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a directory that must not exist yet. Tasks would treat a bare path as local."""
    directory = Folder(spark, path)
    if directory.exists():
        raise FileExistsError(f"{path} exists already")
    return directory.address


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed, retried or speculative tasks never expose partial output."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on a mounted file system and range reads otherwise."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_file(location: str) -> pa.Buffer:
    """Return the whole file as a buffer. Memory-mapped files are paged in on demand."""
    with open_file(location) as file:
        return file.read_buffer()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    path = re.sub("^file:(//)?", "", location)
    if "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
