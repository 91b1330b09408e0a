"""Write results as Parquet tables and as text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from statefold.functions.aut_syntax import (
    format_edge_line,
    has_line_break,
    format_header_line,
)
from statefold.model import Lts
from statefold.plans.checkpoints import materialize
from statefold.plans.concurrency import run_concurrently
from statefold.plans.joins import skew_join
from statefold.plans.ordering import OrderedLists
from statefold.plans.sizing import choose_partition_count, get_rows_per_task
from statefold.sources.text import FilePart, TextFolderWriter

# Supported Spark save modes: fail if the output exists, or overwrite it.
KEEP, REPLACE = "errorifexists", "overwrite"


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, with one subfolder per result.

    Attributes:
        mode: The save mode for the subfolders. Nothing else under ``path`` is modified.
        single_file: Write each text output as one file. Its parts are still written in parallel, then concatenated.
        compressed: Compress text output with gzip.
    """

    path: str
    mode: str = KEEP
    single_file: bool = False
    compressed: bool = False

    def __post_init__(self) -> None:
        if self.mode not in (KEEP, REPLACE):
            raise ValueError(
                f"The save mode must be {KEEP} or {REPLACE}, got {self.mode}"
            )

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.mode(self.mode).parquet(f"{self.path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        spark = next(iter(tables.values())).sparkSession
        writes = (partial(self.write_table, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(spark, *writes)))

    def write_blocks(
        self, members: OrderedLists, tag_columns: Sequence[str] = ()
    ) -> None:
        """Write one line of members per block to ``blocks``, prefixed with the tab-separated ``tag_columns``.

        The chunks of a large block are never collected into one task or value, so line length is unbounded. Each
        is written as a part file ending in the separator (a newline for the last), and the parts are concatenated.
        """
        with self._text_folder("blocks", members.whole) as writer:
            parts = self._write_lines(
                writer,
                members.whole.select(_prefix_with_tags(col("items"), tag_columns)),
            )
            long_line_parts = (
                []
                if members.pieces is None
                else _stage_line_parts(writer, members, tag_columns)
            )
            for file_parts in (
                [list(chain(parts, *long_line_parts))]
                if self.single_file
                else long_line_parts
            ):
                writer.publish(file_parts)

    def write_reduced(self, edges: DataFrame, tag_columns: Sequence[str] = ()) -> None:
        """Write edges to ``reduced`` as unquoted ``(src,label,dst)`` lines prefixed with ``tag_columns``; no header."""
        with self._text_folder("reduced", edges) as writer:
            parts = self._write_lines(
                writer,
                edges.select(
                    _prefix_with_tags(
                        _validate_single_line(format_edge_line(quoted=False)),
                        tag_columns,
                    )
                ),
            )
            if self.single_file:
                writer.publish(parts)

    def write_aut(self, lines: DataFrame, scope: Sequence[str] = ()) -> None:
        """Write the result of ``aut_lines`` to ``aut``: one folder per system, with the header first.

        A system too large for one task is split into part files, to be read in name order. With ``single_file``
        they are concatenated.
        """
        with self._text_folder("aut", lines) as writer:
            if self.single_file and not scope:
                writer.claim()
                sections = (
                    lines.where(condition).select("line_text")
                    for condition in ("is_header", "NOT is_header")
                )
                writer.publish(
                    [part for section in sections for part in writer.stage(section)[()]]
                )
                return
            line_counts = materialize(
                lines.groupBy(*scope).count(), n_lines=F.sum("count")
            )
            n_lines = line_counts.metrics["n_lines"] or 0
            rows_per_task = get_rows_per_task(lines.sparkSession)
            lines_with_count = (
                skew_join(lines, line_counts.frame, scope)
                if scope
                else lines.withColumn("count", lit(n_lines))
            )
            if not self.single_file:
                writer.write(_partition_lines(lines_with_count, scope, n_lines), scope)
                return
            writer.write(
                _partition_lines(
                    lines_with_count.where(col("count") <= rows_per_task),
                    scope,
                    n_lines,
                ),
                scope,
            )
            large_system_lines = _partition_lines(
                lines_with_count.where(col("count") > rows_per_task), scope, n_lines
            )
            for subfolders, parts in writer.stage(large_system_lines, scope).items():
                writer.publish(parts, subfolders)

    def _text_folder(self, name: str, df: DataFrame) -> TextFolderWriter:
        return TextFolderWriter(
            df.sparkSession, f"{self.path}/{name}", self.mode, self.compressed
        )

    def _write_lines(
        self, writer: TextFolderWriter, lines: DataFrame
    ) -> list[FilePart]:
        """Write ``lines`` in any order. With ``single_file``, only stage them and return the staged parts."""
        if not self.single_file:
            writer.write(lines)
            return []
        writer.claim()
        return writer.stage(lines)[()]


def _prefix_with_tags(text: Column, tag_columns: Sequence[str]) -> Column:
    return concat_ws("\t", *tag_columns, text)


def _stage_line_parts(
    writer: TextFolderWriter, lists: OrderedLists, tag_columns: Sequence[str]
) -> list[list[FilePart]]:
    """Stage the chunks of each long line and return its part files in order."""
    text = when(
        col("piece") == 0, _prefix_with_tags(col("items"), tag_columns)
    ).otherwise(col("items"))
    partition_columns = [*lists.keys, "piece"]
    parts_by_line = defaultdict(list)
    for condition, terminator in (("NOT is_last", lists.separator), ("is_last", "\n")):
        staged = writer.stage(
            lists.pieces.where(condition).select(*partition_columns, text),
            partition_columns,
            terminator,
        )
        for subfolders in sorted(
            staged, key=lambda names: int(names[-1].removeprefix("piece="))
        ):
            parts_by_line[subfolders[:-1]] += staged[subfolders]
    return list(parts_by_line.values())


def _partition_lines(lines: DataFrame, scope: Sequence[str], n_lines: int) -> DataFrame:
    """Return ``scope..., line_text`` range-partitioned into task-sized chunks, with each system's header first.

    ``lines`` must have a ``count`` column holding the line count of each row's system.
    """
    spark = lines.sparkSession
    n_chunks = ceil(col("count") / get_rows_per_task(spark))
    chunk_id = when(col("is_header"), 0).otherwise(
        pmod(xxhash64("line_text"), n_chunks)
    )
    partitioned = lines.withColumn("piece", chunk_id).repartitionByRange(
        choose_partition_count(spark, n_lines), *scope, "piece"
    )
    return partitioned.sortWithinPartitions(*scope, "piece", desc("is_header")).select(
        *scope, "line_text"
    )


def aut_lines(lts: Lts) -> DataFrame:
    """Format each system as AUT rows of ``scope..., line_text, is_header``. State ids must be contiguous from 0.

    The header uses the smallest initial state, or 0 if there is none.
    """
    edges = materialize(lts.edges, bulk=True).frame
    states = lts.states.selectExpr(
        *lts.scope, "if(is_initial, state, NULL) AS initial", "true AS is_state"
    )
    headers = (
        states.union(edges.selectExpr(*lts.scope, "NULL", "false"))
        .groupBy(*lts.scope)
        .agg(
            expr("coalesce(min(initial), 0) AS initial"),
            expr("count_if(NOT is_state) AS n_edges"),
            expr("count_if(is_state) AS n_states"),
        )
        .select(
            *lts.scope,
            format_header_line().alias("line_text"),
            lit(True).alias("is_header"),
        )
    )
    return headers.union(
        edges.select(*lts.scope, _validate_single_line(format_edge_line()), lit(False))
    )


def _validate_single_line(line: Column) -> Column:
    error = raise_error("A label with a line break cannot be written as text")
    return when(has_line_break(), error).otherwise(line)
