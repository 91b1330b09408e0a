"""Operations on state partitions: ``scope..., state, block``, where ``block`` is the smallest state, its representative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, struct

from statefold.functions.digests import digest, empty_digest, set_digest
from statefold.model import Lts, join_state_columns, remap_endpoints
from statefold.operators.labels import encode_labels
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.plans.ordering import OrderedLists, number_rows, ordered_list

MEMBER_COLUMNS = {"n_items": "n_states", "items": "members"}


def assign_blocks_by(
    states: DataFrame,
    group_key: Column | str,
    scope: Sequence[str] = (),
    name: str = "block",
) -> DataFrame:
    """Add the column ``name``: the smallest state with the same ``group_key``, treating nulls as equal.

    Uses an aggregate and a join instead of a window to handle skew, since one block may hold most states.
    """
    keyed = states.withColumn("_value", struct(group_key))
    representatives = keyed.groupBy(*scope, "_value").agg(F.min("state").alias(name))
    return skew_join(keyed, representatives, [*scope, "_value"]).select(
        *states.columns, name
    )


def initial_partition(lts: Lts) -> DataFrame:
    """Assign all states of each system to a single block."""
    states = lts.states.select(*lts.key("state"))
    representatives = states.groupBy(*lts.scope).agg(F.min("state").alias("block"))
    return (
        skew_join(states, representatives, lts.scope)
        if lts.scope
        else states.withColumn("block", representatives.scalar())
    )


def block_sizes(partition: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``scope..., block, n_states``."""
    return partition.groupBy(*scope, "block").agg(count("*").alias("n_states"))


def block_count(partition: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``scope..., n_blocks``. Counts representatives, one per block, to avoid shuffling by block."""
    return partition.groupBy(*scope).agg(expr("count_if(state = block) AS n_blocks"))


def collect_member_lists(
    partition: DataFrame, scope: Sequence[str] = ()
) -> OrderedLists:
    """Collect the states of each block into a comma-separated list in ascending order."""
    return OrderedLists.of(partition, [*scope, "block"], ["state"], col("state"), ", ")


def block_members(partition: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``scope..., block, n_states, members``: the result of ``collect_member_lists``, one row per block."""
    return collect_member_lists(partition, scope).in_rows.withColumnsRenamed(
        MEMBER_COLUMNS
    )


def number_blocks(partition: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return ``scope..., block, block_id``, numbering the blocks from 0 in ascending ``block`` order."""
    return number_rows(
        partition.where("state = block").select(*scope, "block"),
        ["block"],
        "block_id",
        within=scope,
    )


def assign_block_ids(partition: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add each state's ``block_id``."""
    with_ids = skew_join(partition, number_blocks(partition, scope), [*scope, "block"])
    return with_ids.select(*partition.columns, "block_id")


def are_in_same_block(partition: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Add the column ``name`` to ``pairs``: whether ``a`` and ``b`` share a block, null if either is unknown."""
    with_a = join_state_columns(pairs, "a", partition, how="left", _a="block")
    with_both = join_state_columns(with_a, "b", partition, how="left", _b="block")
    return with_both.select(*pairs.columns, (col("_a") == col("_b")).alias(name))


def successor_blocks(lts: Lts, partition: DataFrame) -> DataFrame:
    """Return ``scope..., src, label, dst_block`` for every transition row, including duplicates."""
    return _unchecked_successor_blocks(
        lts.with_rows(lts.rows_with_known("src")), partition
    )


def quotient_edges(lts: Lts, partition: DataFrame) -> DataFrame:
    """Return ``scope..., src, label, dst, n_merged``: the edges between blocks and the number of edges merged into each."""
    return build_quotient_edges(lts.rows.distinct(), partition, lts.scope)


def build_quotient_edges(
    edges: DataFrame, partition: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Compute ``quotient_edges`` from edges that are already deduplicated."""
    block_edges = remap_endpoints(edges, partition, "block", scope)
    return block_edges.groupBy(*block_edges.columns).agg(count("*").alias("n_merged"))


def state_signatures(
    lts: Lts, partition: DataFrame, label_dictionary: DataFrame
) -> DataFrame:
    """Return ``scope..., state, n_moves, moves``: each state's distinct moves as sorted ``label_id:block`` text."""
    moves = (
        encode_labels(successor_blocks(lts, partition), label_dictionary)
        .withColumnRenamed("src", "state")
        .distinct()
    )
    sort_cols = ["label_id", "dst_block"]
    move_lists = ordered_list(
        moves, lts.key("state"), sort_cols, concat_ws(":", *sort_cols), ","
    )
    return lts.states.join(move_lists, lts.key("state"), "left").selectExpr(
        *lts.key("state"),
        "coalesce(n_items, 0) AS n_moves",
        "coalesce(items, '') AS moves",
    )


def with_move_digest(
    states: DataFrame, moves: DataFrame, scope: Sequence[str] = (), name: str = "moves"
) -> DataFrame:
    """Add the column ``name``: the digest of the set of ``moves`` rows whose ``src`` is the state.

    All columns of ``moves`` except the scope and ``src`` are hashed. States without moves get the empty-set digest.
    """
    move_cols = [column for column in moves.columns if column not in (*scope, "src")]
    digests = (
        moves.select(*scope, col("src").alias("state"), digest(*move_cols).alias(name))
        .distinct()
        .groupBy(*scope, "state")
        .agg(set_digest(name).alias(name))
    )
    return states.join(digests, [*scope, "state"], "left").withColumn(
        name, coalesce(name, empty_digest())
    )


def refine_step(lts: Lts, partition: DataFrame) -> DataFrame:
    """Return ``scope..., state, old_block, block``, regrouping the states solely by their moves into the given blocks.

    States are grouped by digest and then verified against the actual moves, so hash collisions cannot affect the result.
    """
    moves = distinct_moves(lts, partition)
    digests = with_move_digest(
        partition.withColumnRenamed("block", "old_block"), moves, lts.scope
    )
    new_partition = materialize(
        assign_blocks_by(digests, "moves", lts.scope).select(
            *lts.key("state", "old_block", "block")
        )
    ).frame
    while (
        split_partition := split_mismatched_states(new_partition, moves, lts.scope)
    ) is not None:
        new_partition = split_partition
    return new_partition


def distinct_moves(lts: Lts, partition: DataFrame) -> DataFrame:
    """Return ``scope..., src, label, dst_block``, deduplicated and materialized. Source states are not validated."""
    return materialize(
        _unchecked_successor_blocks(lts, partition).distinct(), bulk=True
    ).frame


def find_mismatched_states(
    partition: DataFrame, moves: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Find the states whose ``distinct_moves`` differ from those of their block's representative, without hashing.

    Returns ``scope..., state, block, n_extra, n_missing, label, dst_block``; the last two are the smallest extra move, or
    null. An empty result proves that the states in each block have the same moves. Extra moves come from an anti-join.
    Missing moves are derived from counts, because listing them would replicate a high-degree representative's moves to
    every state in its block.
    """
    state_key = [*scope, "state"]
    move_cols = ["label", "dst_block"]
    state_moves = join_state_columns(
        moves, "src", partition, scope, block="block"
    ).withColumnRenamed("src", "state")
    representative_moves = moves.withColumnRenamed("src", "block")
    extra_moves = (
        skew_join(
            state_moves.where("state != block"),
            representative_moves,
            [*scope, "block", *move_cols],
            "left_anti",
        )
        .groupBy(*state_key)
        .agg(count("*").alias("n_extra"), F.min(struct(*move_cols)).alias("least"))
    )
    move_counts = moves.groupBy(*scope, col("src").alias("state")).count()
    with_counts = (
        partition.select(*state_key, "block")
        .where("state != block")
        .join(move_counts, state_key, "left")
    )
    return (
        join_state_columns(
            with_counts.join(extra_moves, state_key, "left"),
            "block",
            move_counts,
            scope,
            "left",
            expected="count",
        )
        .fillna(0, ["count", "n_extra", "expected"])
        .selectExpr(
            *state_key,
            "block",
            "n_extra",
            "expected - count + n_extra AS n_missing",
            "least.*",
        )
        .where("n_extra + n_missing > 0")
    )


def split_mismatched_states(
    partition: DataFrame, moves: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame | None:
    """Move mismatched states into new blocks, grouped by how they differ. Return None if there are no mismatches.

    States with the same moves stay together, but a new block may still contain mismatched states.
    """
    mismatched = materialize(find_mismatched_states(partition, moves, scope))
    if not mismatched.rows:
        return None
    regrouped = assign_blocks_by(
        mismatched.frame,
        struct("block", "n_extra", "n_missing", "label", "dst_block"),
        scope,
        "part",
    )
    with_new_blocks = join_state_columns(
        partition, "state", regrouped, scope, "left", _part="part"
    )
    return materialize(
        with_new_blocks.withColumn("block", coalesce("_part", "block")).select(
            *partition.columns
        )
    ).frame


def check_stability(lts: Lts, partition: DataFrame) -> DataFrame:
    """Check whether all states in each block have the same moves.

    Returns ``scope..., block, n_states, n_move_sets, stable, witness``. The witness is the smallest
    state whose moves differ from those of the block's representative.
    """
    move_sets = (
        with_move_digest(
            partition, _unchecked_successor_blocks(lts, partition), lts.scope
        )
        .groupBy(*lts.key("block", "moves"))
        .agg(count("*").alias("n_states"), F.min("state").alias("smallest"))
    )
    return move_sets.groupBy(*lts.key("block")).agg(
        F.sum("n_states").alias("n_states"),
        count("*").alias("n_move_sets"),
        expr("count(*) = 1 AS stable"),
        expr("min(nullif(smallest, block)) AS witness"),
    )


def _unchecked_successor_blocks(lts: Lts, partition: DataFrame) -> DataFrame:
    """Compute ``successor_blocks`` without validating the source states."""
    with_dst_block = join_state_columns(
        lts.rows, "dst", partition, lts.scope, dst_block="block"
    )
    return with_dst_block.select(*lts.key("src", "label", "dst_block"))
