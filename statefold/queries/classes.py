"""Bisimulation and minimization queries over the main transition system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.jobs import tables as jobs
from statefold.jobs.resumable import refine_with_checkpoints
from statefold.model import join_state_columns
from statefold.operators import (
    bisimulation,
    blocks,
    distinction,
    questions,
    silent,
    statistics,
)
from statefold.operators.labels import label_dictionary, rewrite_labels
from statefold.operators.reachability import reachable_part
from statefold.operators.reduction import minimize
from statefold.plans.sizing import DEFAULT_ROWS_PER_TASK
from statefold.queries.inputs import (
    PROTOCOL_CTE,
    SYSTEM_CTE,
    resolve_output_folder,
    resolve_output_path,
    load_protocol,
    system,
    table,
)

# CTEs for every partition refinement round and the final classes. Signatures are compared directly, without hashing.
_ROUNDS_CTE = f"""{SYSTEM_CTE},
history(round, state, block, n_before, n_blocks) AS (
    SELECT 0::BIGINT, state, min(state) OVER (), 0::BIGINT, 1::BIGINT FROM states
    UNION ALL
    SELECT round + 1, state, block, n_blocks, count(*) FILTER (state = block) OVER ()
    FROM (
        SELECT round, state, n_blocks, min(state) OVER (PARTITION BY moves) AS block
        FROM (
            SELECT s.round, s.state, s.n_blocks, list_sort(list(DISTINCT (label, d.block))) AS moves
            FROM history s LEFT JOIN edges ON src = s.state LEFT JOIN history d ON d.state = dst
            WHERE s.n_before <> s.n_blocks GROUP BY ALL))),
classes AS MATERIALIZED (SELECT state, block FROM history WHERE n_before = n_blocks),
merged AS (
    SELECT edges.*, s.block AS src_block, d.block AS dst_block
    FROM edges JOIN classes s ON s.state = src JOIN classes d ON d.state = dst)"""
_CLASSES_CTE = f"RECURSIVE {_ROUNDS_CTE}"


def initial_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the initial partition: a single block of all states, identified by the smallest state ID."""
    return blocks.initial_partition(system(spark, sf_dir))


INITIAL_PARTITION_SQL = "SELECT state, min(state) OVER () AS block FROM states"


def strong_bisimulation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's strong bisimulation class, identified by its smallest state ID."""
    return bisimulation.strong_bisimulation(system(spark, sf_dir))


STRONG_BISIMULATION_SQL = f"WITH {_CLASSES_CTE} SELECT * FROM classes"


def certified_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the strong bisimulation classes, verified against exact signatures to rule out hash collisions."""
    return bisimulation.certified_bisimulation(system(spark, sf_dir))


CERTIFIED_CLASSES_SQL = STRONG_BISIMULATION_SQL


def worklist_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the strong bisimulation classes, revisiting only predecessors of reassigned states after round one."""
    return bisimulation.strong_bisimulation(system(spark, sf_dir), worklist=True)


WORKLIST_CLASSES_SQL = STRONG_BISIMULATION_SQL


def worklist_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the states and edges visited, and the states reassigned, in each round after the first."""
    return bisimulation.worklist_trace(system(spark, sf_dir))


WORKLIST_TRACE_SQL = f"""
WITH {_CLASSES_CTE},
sized AS MATERIALIZED (SELECT round, state, block, count(*) OVER (PARTITION BY round, block) AS size FROM history),
moved AS MATERIALIZED (
    SELECT new.round, state FROM sized new JOIN sized old USING (state) WHERE old.round = new.round - 1
    QUALIFY rank() OVER (PARTITION BY new.round, old.block ORDER BY new.size DESC, new.block) > 1),
touched AS (
    SELECT DISTINCT moved.round + 1 AS round, src
    FROM moved JOIN edges ON dst = moved.state JOIN sized ON sized.state = src AND sized.round = moved.round
    WHERE size > 1)
SELECT round,
    (SELECT count(*) FROM touched WHERE round = r.round) AS n_touched,
    (SELECT count(*) FROM touched JOIN edges USING (src) WHERE round = r.round) AS n_edges,
    (SELECT count(*) FROM moved WHERE round = r.round) AS n_moved
FROM (SELECT DISTINCT round FROM history WHERE round > 1) r"""


def protocol_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each protocol state's class, treating ``tau`` as an ordinary action. The ``tau`` chains are very long."""
    return bisimulation.strong_bisimulation(load_protocol(spark, sf_dir))


PROTOCOL_CLASSES_SQL = (
    f"WITH RECURSIVE {PROTOCOL_CTE}, {_ROUNDS_CTE} SELECT * FROM classes"
)


def k_bisimulation(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return each state's block, grouping states that are indistinguishable within ``k`` steps."""
    return bisimulation.k_bisimulation(system(spark, sf_dir), k)


K_BISIMULATION_SQL = f"""
WITH {_CLASSES_CTE} SELECT state, arg_max(block, round) AS block FROM history WHERE round <= 3 GROUP BY state"""


def refinement_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the block count and the largest block size after each round, until convergence."""
    return bisimulation.refinement_trace(system(spark, sf_dir)).select(
        "round", "n_blocks", "largest_block"
    )


REFINEMENT_TRACE_SQL = f"""
WITH {_CLASSES_CTE}
SELECT round, count(*) AS n_blocks, max(n_states) AS largest_block
FROM (SELECT round, count(*) AS n_states FROM history GROUP BY round, block) GROUP BY round"""


def resume_refinement(
    spark: SparkSession, sf_dir: str, output: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Return each state's block after refinement stops early and after a second run resumes and completes it."""
    output = resolve_output_path(spark, output)
    stopped = refine_with_checkpoints(
        system(spark, sf_dir), output, stop_after=stop_after
    )
    resumed = refine_with_checkpoints(system(spark, sf_dir), output)
    return stopped.partition.withColumnRenamed("block", "block_at_stop").join(
        resumed.partition, "state"
    )


RESUME_REFINEMENT_SQL = f"""
WITH {_CLASSES_CTE}
SELECT state, arg_max(block, round) FILTER (round <= 3) AS block_at_stop, arg_max(block, round) AS block
FROM history GROUP BY state"""


def are_bisimilar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each pair in ``state_pairs`` is bisimilar. The result is null if either state is unknown."""
    return questions.are_bisimilar(
        system(spark, sf_dir), table(spark, sf_dir, "state_pairs")
    )


ARE_BISIMILAR_SQL = f"""
WITH {_CLASSES_CTE}
SELECT pair_id, a, b, x.block = y.block AS bisimilar
FROM state_pairs LEFT JOIN classes x ON x.state = a LEFT JOIN classes y ON y.state = b"""


def distinguishing_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of steps needed to distinguish the states of each pair in ``state_pairs``."""
    return distinction.distinguishing_depth(
        system(spark, sf_dir), table(spark, sf_dir, "state_pairs")
    ).drop("a", "b")


DISTINGUISHING_DEPTH_SQL = f"""
WITH {_CLASSES_CTE}
SELECT pair_id,
    CASE bool_and(x.block = y.block)
        WHEN true THEN 'bisimilar' WHEN false THEN 'different' ELSE 'unknown' END AS verdict,
    min(x.round) FILTER (x.block <> y.block) AS depth
FROM state_pairs LEFT JOIN history x ON x.state = a LEFT JOIN history y ON y.state = b AND y.round = x.round
GROUP BY pair_id"""


def distinguishing_formula(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a minimum-depth modal formula for each non-bisimilar pair in ``state_pairs``, true only in state ``a``."""
    lts = system(spark, sf_dir)
    pairs = table(spark, sf_dir, "state_pairs")
    return distinction.distinguishing_formulas(
        lts, pairs, label_dictionary(lts.transitions)
    ).drop("a", "b")


def block_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bisimulation class's size, and whether it is the deadlock class or contains an initial state."""
    return statistics.describe_blocks(minimize(system(spark, sf_dir)))


BLOCK_SIZES_SQL = f"""
WITH {_CLASSES_CTE}
SELECT block, count(*) AS n_states, block NOT IN (SELECT src FROM edges) AS is_deadlock,
    bool_or(is_initial) AS is_initial
FROM classes JOIN states USING (state) GROUP BY block"""


def reduce_tables(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the minimized system as tables and return its edges."""
    transitions = table(spark, sf_dir, "transitions")
    states = table(spark, sf_dir, "states")
    return jobs.reduce_tables(transitions, states, resolve_output_folder(spark, output))


REDUCE_TABLES_SQL = f"""
WITH {_CLASSES_CTE} SELECT src_block AS src, label, dst_block AS dst, count(*) AS n_merged FROM merged GROUP BY ALL"""


def write_blocks(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the members of each bisimulation class, including the sink state, and write one text line per class.

    A class too large for one task is split across several rows, numbered by ``piece``.
    """
    partition = minimize(system(spark, sf_dir)).partition_with_sink()
    return jobs.store_block_members(
        partition, resolve_output_folder(spark, output), in_pieces=True
    )


_WITH_SINK_CTE = f"""{_CLASSES_CTE},
with_sink AS (
    SELECT state, if(state IN (SELECT src FROM edges), block, -1) AS block FROM classes UNION ALL SELECT -1, -1)"""

WRITE_BLOCKS_SQL = f"""
WITH {_WITH_SINK_CTE}
SELECT block, piece, count(*) AS n_states, string_agg(state, ', ' ORDER BY state) AS members
FROM (
    SELECT *, (row_number() OVER (PARTITION BY block ORDER BY state) - 1) // {DEFAULT_ROWS_PER_TASK} AS piece
    FROM with_sink)
GROUP BY block, piece"""


def write_reduced(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the minimized system as text and return the written edges, with block numbers as endpoints."""
    return jobs.store_reduced_text(
        minimize(system(spark, sf_dir)), resolve_output_folder(spark, output)
    )


WRITE_REDUCED_SQL = rf"""
WITH {_WITH_SINK_CTE},
numbers AS (SELECT state, dense_rank() OVER (ORDER BY block) - 1 AS number FROM with_sink)
SELECT s.number AS src, label, d.number AS dst
FROM edges JOIN numbers s ON s.state = edges.src JOIN numbers d ON d.state = edges.dst
WHERE NOT regexp_matches(label, '[\r\n]')
UNION SELECT 0, 'dead', 0"""


def reduction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single-row summary of the system's size before and after minimization."""
    lts = system(spark, sf_dir)
    return statistics.reduction_report(lts, minimize(lts))


REDUCTION_REPORT_SQL = f"""
WITH {_CLASSES_CTE},
counts AS (
    SELECT (SELECT count(*) FROM states) AS n_states, count(*) AS n_edges, count(DISTINCT label) AS n_labels,
        (SELECT count(*) FROM states) - count(DISTINCT src) AS n_deadlocks,
        (SELECT count(DISTINCT block) FROM classes) AS n_blocks,
        (SELECT count(*) FROM (SELECT block FROM classes GROUP BY block HAVING count(*) = 1)) AS n_singletons,
        count(DISTINCT (src_block, label, dst_block)) AS n_reduced_edges
    FROM merged)
SELECT *, n_blocks / nullif(n_states, 0) AS state_ratio, n_reduced_edges / nullif(n_edges, 0) AS edge_ratio
FROM counts"""


def label_reduction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the edges and source states per label, before and after minimization."""
    lts = system(spark, sf_dir)
    return statistics.label_reduction(lts, minimize(lts))


LABEL_REDUCTION_SQL = f"""
WITH {_CLASSES_CTE}
SELECT label, count(*) AS n_edges, count(DISTINCT src) AS n_sources,
    count(DISTINCT (src_block, dst_block)) AS n_reduced_edges, count(DISTINCT src_block) AS n_source_blocks
FROM merged GROUP BY label"""


def hide_and_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``action_rules`` to rename, hide or drop actions, then return the minimized system's edges."""
    return minimize(
        rewrite_labels(system(spark, sf_dir), table(spark, sf_dir, "action_rules"))
    ).edges


def reachable_reduction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minimize the reachable subsystem and return its edges, flagging those whose source is an initial state."""
    reduced = minimize(reachable_part(system(spark, sf_dir))).system
    return join_state_columns(
        reduced.transitions, "src", reduced.states, src_initial="is_initial"
    )


def phase_preserving_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's bisimulation class, never merging states with different phases."""
    lts = system(spark, sf_dir)
    return lts.states.select("state", "phase").join(
        bisimulation.strong_bisimulation(lts, observe=["phase"]), "state"
    )


def two_way_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's forward-backward bisimulation class, matching both outgoing and incoming edges."""
    return bisimulation.two_way_bisimulation(system(spark, sf_dir))


def markov_lumping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's Markov lumping class, treating its outgoing edges as equally likely."""
    return bisimulation.markov_lumping(system(spark, sf_dir))


def branching_bisimulation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's branching bisimulation class, which ignores inert ``tau`` steps."""
    return silent.branching_bisimulation(system(spark, sf_dir))


def divergence_preserving_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each protocol state's branching bisimulation class, separating divergent from non-divergent states."""
    return silent.divergence_preserving_bisimulation(load_protocol(spark, sf_dir))


def weak_bisimulation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's weak bisimulation class, treating ``tau`` steps as unobservable."""
    return silent.weak_bisimulation(system(spark, sf_dir))
