"""Task-side writes and byte-range reads of binary files on a file system shared by all executors."""

from __future__ import annotations

import uuid
import zlib
from collections import OrderedDict

import pyarrow.fs
from pyspark.sql import SparkSession

from statefold.plans.folders import resolve_hadoop_path

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_MAX_OPEN_FILES = 8


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so Arrow in a task resolves it to the same location as Spark."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toString()


class GzipMemberWriter:
    """Writes a new file of independently readable gzip members.

    The file name is random, so task attempts never write to the same file. Only files listed by a completed Spark
    job are valid; files left by failed attempts are never read.
    """

    def __init__(self, uri: str, suffix: str):
        file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
        file_system.create_dir(folder)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = file_system.open_output_stream(
            f"{folder}/{self.name}", compression=None, buffer_size=1 << 20
        )

    def __enter__(self) -> GzipMemberWriter:
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()

    def write(self, content: bytes) -> tuple[str, int, int]:
        """Append ``content`` as a gzip member and return its file name, offset and compressed length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return self.name, self.size - len(member), len(member)


class GzipMemberReader:
    """Reads individual gzip members from the files in a directory, keeping an LRU cache of open file handles."""

    def __init__(self, uri: str):
        self._file_system, self._folder = pyarrow.fs.FileSystem.from_uri(uri)
        self._files: OrderedDict[str, pyarrow.NativeFile] = OrderedDict()

    def __enter__(self) -> GzipMemberReader:
        return self

    def __exit__(self, *_) -> None:
        for file in self._files.values():
            file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name not in self._files:
            if len(self._files) == _MAX_OPEN_FILES:
                self._files.popitem(last=False)[1].close()
            self._files[name] = self._file_system.open_input_file(
                f"{self._folder}/{name}"
            )
        self._files.move_to_end(name)
        return zlib.decompress(self._files[name].read_at(length, offset), _GZIP_WBITS)
