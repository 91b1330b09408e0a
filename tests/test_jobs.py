"""Tests for jobs that write tables: output files, interruptions and reruns."""

import pytest
from pyspark.errors import AnalysisException
from statefold.jobs.tables import reduce_tables
from statefold.queries.edits import MERGE_TRANSITION_CHANGES_SQL
from statefold.queries.inputs import system, table
from statefold.sources.sinks import OutputFolder
from tests.support.samples import frame


def stored(spark, folder):
    return spark.read.parquet(str(folder)).collect()


def get_file_mtimes(folder, pattern="**/part-*"):
    return {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}


def test_existing_table_is_not_overwritten_by_default(spark, tmp_path):
    OutputFolder(str(tmp_path)).write_table("states", spark.range(1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        OutputFolder(str(tmp_path)).write_table("states", spark.range(2))
