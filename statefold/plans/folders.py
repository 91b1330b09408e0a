"""Directory utilities for the file system shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="statefold-")
    if current_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_hidden_files(
    spark: SparkSession, directories: Iterable[str], suffix: str
) -> list[str]:
    """List the files in ``directories`` that end with ``suffix`` and that Spark skips for their ``_`` or ``.`` prefix."""
    paths = set()
    for directory in directories:
        file_system, pattern = resolve_hadoop_path(
            spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", directory) + f"/[_.]*{suffix}"
        )
        paths |= {
            status.getPath().toString()
            for status in file_system.globStatus(pattern) or []
        }
    return sorted(paths)


def list_completed_partitions(
    spark: SparkSession, base_path: str, partition_column: str
) -> list[int]:
    """List, in ascending order, each ``n`` for which ``base_path/partition_column=n`` has a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{base_path}/{partition_column}=*/_SUCCESS"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )
