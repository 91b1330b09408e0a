"""Parallel text I/O for cases where a single file, or even a single line, is too large for one task."""

from __future__ import annotations

import re
import shutil
import uuid
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from statefold.plans.folders import resolve_hadoop_path
from statefold.plans.sizing import choose_partition_count

# File extensions of the Hadoop compression codecs that are not splittable.
_UNSPLITTABLE_FILE_PATTERN = r"\.(gz|deflate|zst|lz4|snappy)$"
# Low estimate of the size of a compressed edge line. Only used to choose the partition count.
_COMPRESSED_LINE_BYTES = 4
_LINES_PER_CHUNK = 64

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_BUFFER_BYTES = 1 << 20


class TextFiles:
    """Line reader for a file, a directory tree or a glob.

    Attributes:
        paths: Paths of the input files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._text = spark.read.text(path, recursiveFileLookup=True)
        self.paths = self._text.inputFiles()

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from each line's ``value`` and ``_metadata``, in roughly balanced partitions.

        Spark splits uncompressed files itself. An unsplittable file must be decompressed by a single task, so if it is
        much larger than the average partition, its lines are repartitioned before any further processing.
        """
        lines_df = self._text
        spark = self._text.sparkSession
        if not any(re.search(_UNSPLITTABLE_FILE_PATTERN, path) for path in self.paths):
            return lines_df.select(*columns)
        files_df = spark.read.load(self._path, "binaryFile", recursiveFileLookup=True)
        total_bytes, max_file_bytes = files_df.agg(
            F.sum("length"), F.max("length")
        ).first()
        n_partitions = choose_partition_count(
            spark, (total_bytes or 0) // _COMPRESSED_LINE_BYTES
        )
        if not total_bytes or max_file_bytes < (
            size_threshold := 2 * total_bytes // n_partitions
        ):
            return lines_df.select(*columns)
        is_oversized = col("_metadata.file_name").rlike(_UNSPLITTABLE_FILE_PATTERN) & (
            col("_metadata.file_size") >= size_threshold
        )
        # A file is always read in the same order, so the partitioning is deterministic across task retries.
        chunk_id = expr(
            f"monotonically_increasing_id() DIV {_LINES_PER_CHUNK} AS _deal"
        )
        repartitioned_df = (
            lines_df.where(is_oversized)
            .select(*columns, chunk_id)
            .repartition(n_partitions, "_deal")
            .drop("_deal")
        )
        return repartitioned_df.union(lines_df.where(~is_oversized).select(*columns))


class FilePart(NamedTuple):
    """A part file to be concatenated into a larger file. ``path`` is a Hadoop ``Path`` object."""

    path: Any
    n_bytes: int


class TextFolderWriter:
    """Context manager that writes a directory of text files and adds a ``_SUCCESS`` marker on normal exit.

    Call ``write`` or ``claim`` first; the save ``mode`` determines whether an existing directory is overwritten or
    rejected. More text can then be staged in parallel, and any sequence of staged parts published as a single file.

    Args:
        compressed: Compress with gzip, which allows parts to be concatenated into one multi-member file.
    """

    def __init__(
        self, spark: SparkSession, path: str, mode: str, compressed: bool = False
    ):
        self._spark = spark
        self._path = path
        self._mode = mode
        self._compressed = compressed
        self._run = uuid.uuid4().hex
        # Readers ignore paths that start with an underscore.
        self._staging = f"{path}/_staging-{self._run}"
        self._n_staged = self._n_published = 0

    def __enter__(self) -> TextFolderWriter:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        file_system, staging_path = resolve_hadoop_path(self._spark, self._staging)
        file_system.delete(staging_path, True)
        if exc_type is None:
            file_system.create(
                resolve_hadoop_path(self._spark, f"{self._path}/_SUCCESS")[1]
            ).close()

    def write(self, lines_df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write one file per task, partitioned into subdirectories by the ``partition_by`` columns."""
        self._writer(lines_df, partition_by).mode(self._mode).text(self._path)

    def claim(self) -> None:
        """Initialize an empty output directory."""
        self.write(self._spark.range(0).selectExpr("id", "'' AS line"), ["id"])

    def stage(
        self, texts: DataFrame, partition_by: Sequence[str] = (), line_sep: str = "\n"
    ) -> dict[tuple[str, ...], list[FilePart]]:
        """Write ``texts`` to the staging directory, terminating each row with ``line_sep``.

        Returns the part files in task order, keyed by their ``column=value`` partition directory names.
        """
        self._n_staged += 1
        output_dir = f"{self._staging}/{self._n_staged}"
        self._writer(texts, partition_by).text(output_dir, lineSep=line_sep)
        file_system, output_path = resolve_hadoop_path(self._spark, output_dir)
        file_iterator = file_system.listFiles(output_path, True)
        staged_files = []
        while file_iterator.hasNext():
            status = file_iterator.next()
            *partition_dirs, file_name = (
                status.getPath().toString().split("/")[-len(partition_by) - 1 :]
            )
            if part_match := re.match(r"part-(\d+)-.*c(\d+)\.txt", file_name):
                staged_files.append(
                    (
                        *map(int, part_match.groups()),
                        tuple(partition_dirs),
                        FilePart(status.getPath(), status.getLen()),
                    )
                )
        parts = defaultdict(list)
        for *_, partition_dirs, part in sorted(staged_files):
            parts[partition_dirs].append(part)
        return parts

    def publish(
        self, parts: Sequence[FilePart], partition_dirs: Sequence[str] = ()
    ) -> None:
        """Concatenate ``parts`` into one output file, which becomes visible only once it is complete."""
        file_name = f"part-joined-{self._n_published:05d}-{self._run}.txt{'.gz' if self._compressed else ''}"
        self._n_published += 1
        file_system, temp_path = resolve_hadoop_path(
            self._spark, f"{self._staging}/{file_name}"
        )
        concatenate_files(
            self._spark,
            file_system,
            [part for part in parts if part.n_bytes],
            temp_path,
        )
        _move_file(
            file_system,
            temp_path,
            resolve_hadoop_path(
                self._spark, "/".join([self._path, *partition_dirs, file_name])
            )[1],
        )

    def _writer(self, texts: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        return texts.write.options(
            compression="gzip" if self._compressed else "none", **options
        ).partitionBy(*partition_by)


def concatenate_files(
    spark: SparkSession, file_system: Any, parts: Sequence[FilePart], target: Any
) -> None:
    """Concatenate ``parts`` into the new file ``target``. The part files may be moved or deleted.

    File systems with native concat, such as HDFS, relink the blocks without copying data. On a mounted file system,
    a separate task copies each part to its offset. Object stores support neither, so they use a buffered stream copy.
    """
    if len(parts) == 1:
        _move_file(file_system, parts[0].path, target)
    elif parts and file_system.hasPathCapability(target, _CONCAT_CAPABILITY):
        _relink(spark, file_system, parts, target)
    elif parts and file_system.getUri().getScheme() == "file":
        _copy_to_offsets(
            spark, parts, file_system.makeQualified(target).toUri().getPath()
        )
    else:
        _stream(spark, file_system, parts, target)


def _relink(
    spark: SparkSession, file_system: Any, parts: Sequence[FilePart], target: Any
) -> None:
    """Concatenate ``parts`` natively, first moving them to the target's directory as HDFS requires."""
    sibling_paths = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(parts)
    )
    for index, part in enumerate(parts):
        sibling_paths[index] = target.suffix(f".{index}")
        _move_file(file_system, part.path, sibling_paths[index])
    file_system.create(target).close()
    file_system.concat(target, sibling_paths)


def _copy_to_offsets(
    spark: SparkSession, parts: Sequence[FilePart], target: str
) -> None:
    def copy_part(path_and_offset: tuple[str, int]) -> None:
        with open(path_and_offset[0], "rb") as source, open(
            target, "r+b"
        ) as target_file:
            target_file.seek(path_and_offset[1])
            shutil.copyfileobj(source, target_file, _BUFFER_BYTES)

    *offsets, total_bytes = accumulate((part.n_bytes for part in parts), initial=0)
    with open(target, "xb") as new_file:
        new_file.truncate(total_bytes)
    source_paths = [part.path.toUri().getPath() for part in parts]
    spark.sparkContext.parallelize(
        zip(source_paths, offsets, strict=True), len(parts)
    ).foreach(copy_part)


def _stream(
    spark: SparkSession, file_system: Any, parts: Sequence[FilePart], target: Any
) -> None:
    output_stream = file_system.create(target)
    try:
        for part in parts:
            input_stream = file_system.open(part.path)
            try:
                getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
                    input_stream, output_stream, _BUFFER_BYTES
                )
            finally:
                input_stream.close()
    finally:
        output_stream.close()


def _move_file(file_system: Any, source: Any, target: Any) -> None:
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not move {source.toString()} to {target.toString()}")
