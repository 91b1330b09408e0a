"""Batch jobs that process AUT files.

``source`` is a path to text files or a DataFrame of ``file_id, line_no, line_text``. ``mode`` is the Spark
save mode for the subdirectories that a job writes under ``output``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statefold.jobs.tables import store_block_members
from statefold.model import Lts
from statefold.operators.reduction import minimize, renumber_states
from statefold.plans.checkpoints import materialize
from statefold.plans.concurrency import run_concurrently
from statefold.sources.aut import (
    FILE_KEY,
    AutLibrary,
    read_aut,
    read_aut_file,
    read_aut_text,
)
from statefold.sources.sinks import KEEP, REPLACE, OutputFolder, aut_lines


def bisimulate_aut(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    *,
    reduce: bool = False,
    single_file: bool = False,
    mode: str = REPLACE,
) -> DataFrame:
    """Compute the bisimulation classes of every valid file or, with ``reduce``, its minimised system.

    Writes the ``rejected`` table and the text directory ``blocks`` or ``reduced``, where each line is prefixed with
    its file id and a tab. The sink state is included as state -1, and as block 0 with a ``dead`` self-loop.
    """
    folder = OutputFolder(output, mode, single_file)
    library = _open(spark, source, folder)
    result_df, _ = run_concurrently(
        spark,
        partial(
            _reduce_and_store, library.models if reduce else library.lts, folder, reduce
        ),
        partial(folder.write_table, "rejected", library.rejected),
    )
    return result_df


def bisimulate_aut_file(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    reduce: bool = False,
    single_file: bool = False,
    mode: str = REPLACE,
) -> DataFrame:
    """Like ``bisimulate_aut``, but for a single AUT file of any size. Output lines have no file id prefix.

    ``path`` is a file or a directory of part files. Raises ``InvalidAutError`` before writing any output
    if the input is invalid.
    """
    lts = read_aut_file(spark, path, every_state=not reduce)
    return _reduce_and_store(lts, OutputFolder(output, mode, single_file), reduce)


def reduce_to_aut(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    *,
    single_file: bool = False,
    mode: str = KEEP,
) -> DataFrame:
    """Minimise each valid file and write it to ``aut/file_id=n`` as valid AUT, without a sink state."""
    folder = OutputFolder(output, mode, single_file)
    library = _open(spark, source, folder)
    lines_df = materialize(
        aut_lines(renumber_states(minimize(library.models).system))
    ).frame
    run_concurrently(
        spark,
        partial(folder.write_aut, lines_df, FILE_KEY),
        partial(folder.write_table, "rejected", library.rejected),
    )
    return lines_df


def load_aut(
    spark: SparkSession, source: str | DataFrame, output: str, *, mode: str = KEEP
) -> DataFrame:
    """Load valid files into the ``headers``, ``states`` and ``edges`` tables, and return ``edges``.

    Invalid files are listed in ``rejected``, and their lines are written to ``quarantine``.
    """
    folder = OutputFolder(output, mode)
    library = _open(spark, source, folder, numbered=True)
    tables = folder.write_tables(
        headers=library.valid,
        states=library.declared_states(),
        edges=library.edge_lines,
        rejected=library.rejected,
        quarantine=library.rejected_lines,
    )
    return tables["edges"]


def _open(
    spark: SparkSession,
    source: str | DataFrame,
    folder: OutputFolder,
    numbered: bool = False,
) -> AutLibrary:
    """Read ``source``. For text input, also write the path-to-id mapping to ``files`` and unread files to ``skipped``."""
    if isinstance(source, DataFrame):
        return read_aut(source)
    aut_text = read_aut_text(spark, source, numbered=numbered)
    folder.write_tables(files=aut_text.names, skipped=aut_text.skipped)
    return read_aut(aut_text.lines, aut_text.names)


def _reduce_and_store(lts: Lts, folder: OutputFolder, reduce: bool) -> DataFrame:
    reduction = minimize(lts)
    if not reduce:
        return store_block_members(reduction.partition_with_sink(), folder, lts.scope)
    edges_df = materialize(reduction.edges_with_sink(), bulk=True).frame
    folder.write_reduced(edges_df, lts.scope)
    return edges_df
