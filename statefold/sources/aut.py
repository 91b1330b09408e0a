"""Read AUT files into numbered lines, parse them, and build a validated library of systems."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from urllib import parse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from statefold.functions.aut_syntax import (
    EDGE,
    HEADER,
    MALFORMED,
    parse_line_fields,
    classify_line,
    unquote,
)
from statefold.model import SINK, Lts, get_endpoint_states
from statefold.plans.checkpoints import Snapshot, materialize
from statefold.plans.folders import list_hidden_files
from statefold.plans.joins import skew_join
from statefold.plans.ordering import number_rows
from statefold.plans.sizing import choose_partition_count, get_rows_per_task
from statefold.sources.tables import STATUS_OK
from statefold.sources.text import TextFiles

FILE_KEY = ("file_id",)

_IS_VALID = f"status = '{STATUS_OK}'"

# Per-file statistics: column name -> (SQL expression for one parsed line, aggregate function).
_FILE_STATS_AGGREGATES = {
    "n_lines": ("bigint(kind IS NOT NULL)", F.sum),
    "n_headers": (f"bigint(kind <=> '{HEADER}')", F.sum),
    "n_edge_lines": (f"bigint(kind <=> '{EDGE}')", F.sum),
    "n_malformed": (f"bigint(kind <=> '{MALFORMED}')", F.sum),
    "max_state": ("greatest(src, dst)", F.max),
    "initial": ("initial", F.max),
    "n_transitions": ("n_transitions", F.max),
    "n_states": ("n_states", F.max),
}
FILE_STATS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in ("file_id", *_FILE_STATS_AGGREGATES))
    + ", status string"
)

# Each edge line references at most two states, so a file's first isolated state is always below this bound.
_MAX_ENUMERATED_STATES_EXPR = "2 * n_edge_lines + 1024"


class InvalidAutError(ValueError):
    """Raised when a job that requires valid AUT receives invalid input."""


@dataclass(frozen=True)
class AutTextTables:
    """The contents and names of AUT text files as DataFrames.

    Attributes:
        lines: ``file_id, line_no, line_text``.
        names: ``file_id, file_name``.
        skipped: The ``file_name`` of hidden ``.aut`` files (starting with ``_`` or ``.``), which Spark cannot read.
    """

    lines: DataFrame
    names: DataFrame
    skipped: DataFrame


def read_aut_text(
    spark: SparkSession,
    path: str,
    folder_per_model: bool = False,
    numbered: bool = True,
) -> AutTextTables:
    """Read a file, folder tree or glob, splitting large files across tasks even if they are compressed.

    File ids are assigned from 0 in path order.

    Args:
        folder_per_model: Treat the part files of each folder, in name order, as one AUT text.
        numbered: Compute ``line_no``, which requires materializing the text. If false, ``line_no`` is null.
    """

    def normalize_file_name(path_column: str) -> Column:
        uri = url_decode(
            replace(regexp_replace(path_column, ":///", ":/"), lit("+"), lit("%2B"))
        )
        return (regexp_replace(uri, "/[^/]*$", "") if folder_per_model else uri).alias(
            "file_name"
        )

    def create_paths_df(paths: list[str]) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"file_name": pa.array(paths, pa.string())})
        )

    text = TextFiles(spark, path)
    files = text.paths
    skipped = create_paths_df(
        list_hidden_files(
            spark,
            {path, *(parse.unquote(file.rpartition("/")[0]) for file in files)},
            ".aut",
        )
    )
    names = number_rows(
        create_paths_df(files).select(normalize_file_name("file_name")).distinct(),
        ["file_name"],
        "file_id",
    )
    names = names.select("file_id", "file_name")
    if not numbered:
        lines = skew_join(
            text.select(normalize_file_name("_metadata.file_path"), "value"),
            names,
            ["file_name"],
        )
        return AutTextTables(
            lines.selectExpr(
                "file_id", "bigint(NULL) AS line_no", "value AS line_text"
            ),
            names,
            skipped,
        )
    lines_with_metadata = text.select(
        normalize_file_name("_metadata.file_path"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    raw_lines = materialize(lines_with_metadata, bulk=True).frame

    # Positions are consecutive within a file split, so adding a per-split shift converts them to line numbers.
    split_keys = ["file_name", "part", "offset"]
    cumulative_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("part", "offset")
    )
    shifts = materialize(
        raw_lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("position").alias("last"))
        .select(*split_keys, (cumulative_line_count - col("last")).alias("shift"))
        .join(names, "file_name")
    ).frame
    lines = raw_lines.join(shifts, split_keys).selectExpr(
        "file_id", "position + shift AS line_no", "line_text"
    )
    return AutTextTables(lines, names, skipped)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and its edge or header fields, which are null for other kinds.

    The edge fields are ``src, label, dst`` and the header fields are ``initial, n_transitions, n_states``.
    Requires no shuffle and also works on streaming DataFrames.
    """
    first, middle, last = parse_line_fields(col("line_text"))
    raw_kind = col("_shape")
    fields = lines.withColumns(
        {
            "_shape": classify_line(col("line_text")),
            "_first": first.try_cast("long"),
            "_middle": middle,
            "_last": last.try_cast("long"),
        }
    ).withColumn(
        "_count", when(raw_kind == HEADER, col("_middle").try_cast("long")).otherwise(0)
    )
    has_overflow = raw_kind.isin(EDGE, HEADER) & (
        isnull("_first") | isnull("_count") | isnull("_last")
    )
    is_edge = col("kind") == EDGE
    is_header = col("kind") == HEADER
    return fields.withColumn(
        "kind", when(has_overflow, MALFORMED).otherwise(raw_kind)
    ).select(
        *lines.columns,
        "kind",
        when(is_edge, col("_first")).alias("src"),
        when(is_edge, unquote(col("_middle"))).alias("label"),
        when(is_edge, col("_last")).alias("dst"),
        when(is_header, col("_first")).alias("initial"),
        when(is_header, col("_count")).alias("n_transitions"),
        when(is_header, col("_last")).alias("n_states"),
    )


def parse_transition_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and drop blanks and headers, keeping edges and malformed lines. Edge labels may contain ``des``."""
    return parse_lines(lines).where(col("kind").isin(EDGE, MALFORMED))


def compute_file_stats(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its line counts by kind, maximum state id, header fields and ``status``."""
    return merge_file_stats(
        parsed.selectExpr(
            "file_id",
            *(
                f"{expr} AS {name}"
                for name, (expr, _) in _FILE_STATS_AGGREGATES.items()
            ),
        )
    )


def merge_file_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge statistics computed over disjoint sets of lines into one row per file, and derive its ``status``."""
    merged = partial_stats.groupBy("file_id").agg(
        *(
            agg_func(name).alias(name)
            for name, (_, agg_func) in _FILE_STATS_AGGREGATES.items()
        )
    )
    return merged.withColumn("status", _file_status())


def _file_status() -> Column:
    return (
        when(coalesce("n_lines", lit(0)) == 0, "empty")
        .when(col("n_headers") != 1, "bad_header")
        .when(col("n_malformed") > 0, "malformed")
        .when(greatest("initial", "max_state") >= col("n_states"), "out_of_range")
        .otherwise(STATUS_OK)
    )


@dataclass(frozen=True)
class AutLibrary:
    """A collection of AUT files, parsed once and validated per file.

    A file is valid if it has exactly one header, no malformed lines, and all state ids are below
    the declared state count. The declared edge count does not affect validity.

    Attributes:
        lines: The input lines.
        tallies: The materialized result of ``compute_file_stats``.
        edge_lines: ``file_id, line_no, src, label, dst`` of the valid files.
    """

    lines: DataFrame
    tallies: Snapshot
    edge_lines: DataFrame

    @property
    def statuses(self) -> DataFrame:
        """``file_id, status`` for every file.

        The status is the first of ``empty``, ``bad_header``, ``malformed``, ``out_of_range`` that applies, else ``ok``.
        """
        return self.tallies.frame.select("file_id", "status")

    @property
    def valid(self) -> DataFrame:
        """``file_id, initial, n_transitions, n_states, n_edge_lines``: the valid files and their headers."""
        return self.tallies.frame.where(_IS_VALID).select(
            "file_id", "initial", "n_transitions", "n_states", "n_edge_lines"
        )

    @property
    def rejected(self) -> DataFrame:
        """``file_id, reason`` for the invalid files."""
        return self.statuses.where(col("status") != STATUS_OK).withColumnRenamed(
            "status", "reason"
        )

    @property
    def rejected_lines(self) -> DataFrame:
        return skew_join(self.lines, self.rejected, FILE_KEY)

    @cached_property
    def lts(self) -> Lts:
        """The valid files as systems keyed by ``file_id``, including every declared state."""
        return self._family(self.declared_states())

    @cached_property
    def models(self) -> Lts:
        """A compact form of ``lts`` for operators that do not output individual states.

        Behaviours, block ids and block sizes are the same as in ``lts``. A header can declare billions of
        isolated states, which are all bisimilar. Those at or above ``_MAX_ENUMERATED_STATES_EXPR`` are
        omitted, except for the first, which is kept as a representative and carries their count.
        """
        if not self.tallies.metrics["n_sparse"]:
            return self.lts
        limits = self.valid.withColumn(
            "limit", F.expr(f"least(n_states, {_MAX_ENUMERATED_STATES_EXPR})")
        )
        sparse_files = limits.where("limit < n_states")
        referenced_states = (
            get_endpoint_states(self.edge_lines, FILE_KEY)
            .union(self.valid.select("file_id", "initial"))
            .distinct()
        )
        states_over_limit = materialize(
            skew_join(referenced_states, sparse_files, FILE_KEY).where("state >= limit")
        ).frame
        # The first omitted state is either the limit itself or directly follows a referenced state.
        representatives = materialize(
            states_over_limit.selectExpr(
                "file_id", "state + 1 AS state", "-1 AS n_unlisted"
            )
            .union(sparse_files.selectExpr("file_id", "limit", "n_states - limit - 1"))
            .join(
                states_over_limit.selectExpr("file_id", "state", "true AS is_named"),
                ["file_id", "state"],
                "left",
            )
            .groupBy("file_id")
            .agg(
                F.expr("min(if(is_named, NULL, state)) AS state"),
                F.sum("n_unlisted").alias("n_unlisted"),
            )
            .where("n_unlisted >= 0")
        ).frame
        states_under_limit = _generate_states(
            limits.withColumn("n_states", col("limit")),
            0,
            self.tallies.metrics["n_listed"],
        )
        states = states_under_limit.union(_flag_initial(states_over_limit)).union(
            representatives.selectExpr("file_id", "state", "false")
        )
        return self._family(states, representatives)

    def declared_states(self, with_sink: bool = False) -> DataFrame:
        """Return ``file_id, state, is_initial`` for all declared states of the valid files."""
        return _generate_states(
            self.valid,
            SINK if with_sink else 0,
            int(self.tallies.metrics["n_states"] or 0),
        )

    def _family(
        self, states: DataFrame, representatives: DataFrame | None = None
    ) -> Lts:
        initial_states = self.valid.selectExpr("file_id", "initial AS state")
        return Lts(
            states,
            self.edge_lines,
            FILE_KEY,
            starts=initial_states,
            stand_ins=representatives,
        )


def read_aut_file(spark: SparkSession, path: str, every_state: bool = True) -> Lts:
    """Read one system from an AUT file or a folder of part files. Raises ``InvalidAutError`` if it is invalid.

    The text is parsed, validated and materialized in a single pass.

    Args:
        every_state: Include every declared state. If false, large numbers of isolated states are collapsed
            into one representative, as in ``AutLibrary.models``.
    """
    lines = TextFiles(spark, path).select(col("value").alias("line_text"))
    aggregates = {
        name: agg_func(F.expr(expr))
        for name, (expr, agg_func) in _FILE_STATS_AGGREGATES.items()
    }
    parsed = materialize(parse_lines(lines).drop("line_text"), bulk=True, **aggregates)
    stat_columns = [
        lit(value).cast("long").alias(name) for name, value in parsed.metrics.items()
    ]
    file_stats = spark.sql("VALUES (0)").select(*stat_columns)
    status, is_sparse = file_stats.select(
        _file_status(), F.expr(f"n_states > {_MAX_ENUMERATED_STATES_EXPR}")
    ).first()
    if status != STATUS_OK:
        raise InvalidAutError(f"The input is not valid AUT: {status}")
    edges = parsed.frame.where(col("kind") == EDGE)
    initial_states = file_stats.selectExpr("initial AS state")
    if is_sparse and not every_state:
        file_columns = {"file_id": lit(0), "status": lit(STATUS_OK)}
        models = AutLibrary(
            lines,
            _materialize_file_stats(file_stats.withColumns(file_columns)),
            edges.withColumns(file_columns),
        ).models
        return Lts(
            models.states.drop(*FILE_KEY),
            edges,
            starts=initial_states,
            stand_ins=models.stand_ins.drop(*FILE_KEY),
        )
    n_states = parsed.metrics["n_states"]
    initial = parsed.metrics["initial"]
    states = spark.range(
        n_states, numPartitions=choose_partition_count(spark, n_states)
    )
    return Lts(
        states.selectExpr("id AS state", f"id = {initial} AS is_initial"),
        edges,
        starts=initial_states,
    )


def read_aut(lines: DataFrame, expected_files: DataFrame | None = None) -> AutLibrary:
    """Parse and validate a DataFrame of ``file_id, line_no, line_text``.

    Args:
        expected_files: The ``file_id`` of files to report as ``empty`` if they have no lines.
    """
    parsed = materialize(parse_lines(lines).drop("line_text"), bulk=True).frame
    stats_input = (
        parsed
        if expected_files is None
        else parsed.unionByName(
            expected_files.select("file_id"), allowMissingColumns=True
        )
    )
    file_stats = _materialize_file_stats(compute_file_stats(stats_input))
    edge_lines = parsed.where(col("kind") == EDGE).select(
        "file_id", "line_no", "src", "label", "dst"
    )
    return AutLibrary(
        lines,
        file_stats,
        skew_join(edge_lines, file_stats.frame.where(_IS_VALID), FILE_KEY, "left_semi"),
    )


def _materialize_file_stats(file_stats: DataFrame) -> Snapshot:
    return materialize(
        file_stats,
        n_states=F.expr(f"sum(double(n_states) * int({_IS_VALID}))"),
        n_listed=F.expr(
            f"sum(least(n_states, {_MAX_ENUMERATED_STATES_EXPR}) * int({_IS_VALID}))"
        ),
        n_sparse=F.expr(
            f"count_if({_IS_VALID} AND n_states > {_MAX_ENUMERATED_STATES_EXPR})"
        ),
    )


def _generate_states(
    headers: DataFrame, first_state: int, estimated_rows: int
) -> DataFrame:
    """Generate each file's states in ``[first_state, n_states)``, in task-sized ranges.

    The optimizer estimates the generated rows from the size of ``headers`` and would broadcast any number of them.
    Unless ``estimated_rows`` fits in one task, the result is materialized to give it accurate size statistics.
    """
    rows_per_task = get_rows_per_task(headers.sparkSession)
    states = _flag_initial(
        headers.withColumn(
            "start",
            F.expr(f"explode(sequence({first_state}L, n_states - 1, {rows_per_task}))"),
        )
        .repartition(
            choose_partition_count(headers.sparkSession, estimated_rows),
            "file_id",
            "start",
        )
        .withColumn(
            "state",
            F.expr(
                f"explode(sequence(start, least(start + {rows_per_task}, n_states) - 1))"
            ),
        )
    )
    return states if estimated_rows <= rows_per_task else materialize(states).frame


def _flag_initial(states: DataFrame) -> DataFrame:
    return states.selectExpr("file_id", "state", "state = initial AS is_initial")


def count_violations(lines: DataFrame) -> DataFrame:
    """Run seven data quality checks per file and return ``file_id, check_name, n_violations``.

    Violations never fail the job. Checks that depend on the header are null unless the file has exactly one.
    """
    parsed = materialize(
        parse_lines(lines).drop("line_text", "line_no"), bulk=True
    ).frame
    file_stats = materialize(compute_file_stats(parsed)).frame
    edge_counts = (
        parsed.where(col("kind") == EDGE)
        .groupBy("file_id", "src", "label", "dst")
        .count()
    )
    edge_violations = (
        skew_join(edge_counts, file_stats.select("file_id", "n_states"), FILE_KEY)
        .groupBy("file_id")
        .agg(
            F.expr("sum(count - 1) AS repeats"),
            F.expr("sum(if(src >= n_states, count, 0)) AS bad_sources"),
            F.expr("sum(if(dst >= n_states, count, 0)) AS bad_targets"),
        )
    )
    checks = file_stats.join(edge_violations, "file_id", "left").selectExpr(
        "file_id",
        "abs(n_headers - 1) AS header_count",
        "n_malformed AS malformed_lines",
        "coalesce(repeats, 0) AS duplicate_edges",
        "if(n_headers = 1, coalesce(bad_sources, 0), NULL) AS source_out_of_range",
        "if(n_headers = 1, coalesce(bad_targets, 0), NULL) AS target_out_of_range",
        "if(n_headers = 1, bigint(initial >= n_states), NULL) AS initial_out_of_range",
        "if(n_headers = 1, abs(n_transitions - n_edge_lines), NULL) AS edge_count_mismatch",
    )
    return checks.unpivot("file_id", None, "check_name", "n_violations")
