"""Queries over the user-defined partition that groups states by ``control_point``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.jobs.tables import store_block_members
from statefold.operators import blocks
from statefold.operators.labels import label_dictionary
from statefold.plans.checkpoints import materialize
from statefold.queries.inputs import SYSTEM_CTE, resolve_output_folder, system, table

_GROUPING_CTE = f"""{SYSTEM_CTE},
given AS (SELECT state, min(state) OVER (PARTITION BY control_point) AS block FROM states),
moves AS (SELECT DISTINCT src, label_id, block FROM edges JOIN label_ids USING (label) JOIN given ON state = dst),
move_sets AS (
    SELECT state, given.block, count(src) AS n_moves,
        coalesce(string_agg(label_id || ':' || moves.block, ',' ORDER BY label_id, moves.block), '') AS moves
    FROM given LEFT JOIN moves ON src = state GROUP BY state, given.block)"""


def _load_control_point_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(
        blocks.assign_blocks_by(table(spark, sf_dir, "states"), "control_point").select(
            "state", "block"
        )
    ).frame


def successor_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid transition row with the block of its target state."""
    return blocks.successor_blocks(
        system(spark, sf_dir), _load_control_point_blocks(spark, sf_dir)
    )


SUCCESSOR_BLOCKS_SQL = f"""
WITH {_GROUPING_CTE} SELECT src, label, block AS dst_block FROM usable JOIN given ON state = dst"""


def state_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's signature, the set of its (label ID, target block) moves, as a string."""
    lts = system(spark, sf_dir)
    return blocks.state_signatures(
        lts,
        _load_control_point_blocks(spark, sf_dir),
        label_dictionary(lts.transitions),
    )


STATE_SIGNATURES_SQL = (
    f"WITH {_GROUPING_CTE} SELECT state, n_moves, moves FROM move_sets"
)


def refine_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one refinement round, regrouping the states by signature."""
    return blocks.refine_step(
        system(spark, sf_dir), _load_control_point_blocks(spark, sf_dir)
    )


REFINE_STEP_SQL = f"""
WITH {_GROUPING_CTE}
SELECT state, block AS old_block, min(state) OVER (PARTITION BY moves) AS block FROM move_sets"""


def abstraction_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each block is stable (its states share one signature), with a witness state if it is not."""
    return blocks.check_stability(
        system(spark, sf_dir), _load_control_point_blocks(spark, sf_dir)
    )


ABSTRACTION_CHECK_SQL = f"""
WITH {_GROUPING_CTE}
SELECT m.block, count(*) AS n_states, count(DISTINCT m.moves) AS n_move_sets, n_move_sets = 1 AS stable,
    min(m.state) FILTER (m.moves <> leader.moves) AS witness
FROM move_sets m JOIN move_sets leader ON leader.state = m.block GROUP BY m.block"""


def abstraction_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the states whose exact signature differs from that of their block's representative.

    Each row has the number of extra and missing moves, and one example of an extra move.
    """
    partition = _load_control_point_blocks(spark, sf_dir)
    return blocks.find_mismatched_states(
        partition, blocks.distinct_moves(system(spark, sf_dir), partition)
    )


ABSTRACTION_DIFFERENCES_SQL = f"""
WITH {_GROUPING_CTE},
sets AS (
    SELECT s.state, s.block,
        coalesce(list(DISTINCT {{'label': label, 'dst_block': d.block}}) FILTER (label IS NOT NULL), []) AS moves
    FROM given s LEFT JOIN edges ON src = s.state LEFT JOIN given d ON d.state = dst GROUP BY ALL),
compared AS (
    SELECT own.state, own.block,
        list_sort([move FOR move IN own.moves IF NOT list_contains(leader.moves, move)]) AS extra,
        [move FOR move IN leader.moves IF NOT list_contains(own.moves, move)] AS missing
    FROM sets own JOIN sets leader ON leader.state = own.block AND own.state <> own.block)
SELECT state, block, len(extra) AS n_extra, len(missing) AS n_missing,
    extra[1].label AS label, extra[1].dst_block AS dst_block
FROM compared WHERE n_extra + n_missing > 0"""


def block_members(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Return the member states of each block and write them as text."""
    return store_block_members(
        _load_control_point_blocks(spark, sf_dir),
        resolve_output_folder(spark, output, single_file),
    )


BLOCK_MEMBERS_SQL = f"""
WITH {_GROUPING_CTE}
SELECT block, count(*) AS n_states, string_agg(state, ', ' ORDER BY state) AS members FROM given GROUP BY block"""


def block_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of blocks."""
    return blocks.block_count(_load_control_point_blocks(spark, sf_dir))


BLOCK_COUNT_SQL = (
    f"WITH {_GROUPING_CTE} SELECT count(DISTINCT block) AS n_blocks FROM given"
)


def number_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each block a sequential zero-based ID, in ascending order of ``block``."""
    return blocks.number_blocks(_load_control_point_blocks(spark, sf_dir))


NUMBER_BLOCKS_SQL = f"""
WITH {_GROUPING_CTE} SELECT block, row_number() OVER (ORDER BY block) - 1 AS block_id FROM given GROUP BY block"""


def assign_block_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state with its block and that block's zero-based ID."""
    return blocks.assign_block_ids(_load_control_point_blocks(spark, sf_dir))


ASSIGN_BLOCK_IDS_SQL = f"WITH {_GROUPING_CTE} SELECT *, dense_rank() OVER (ORDER BY block) - 1 AS block_id FROM given"


def quotient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of the quotient system, which has one state per block."""
    return blocks.quotient_edges(
        system(spark, sf_dir), _load_control_point_blocks(spark, sf_dir)
    )


QUOTIENT_SQL = f"""
WITH {_GROUPING_CTE}
SELECT s.block AS src, label, d.block AS dst, count(*) AS n_merged
FROM edges JOIN given s ON s.state = edges.src JOIN given d ON d.state = edges.dst GROUP BY ALL"""
