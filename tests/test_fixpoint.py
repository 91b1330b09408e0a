"""Tests that worklist rounds and pointer doubling produce the same blocks as full rounds, with far less work."""

import random

import pytest

from statefold import (
    bisimulate_aut_file,
    from_tables,
    strong_bisimulation,
    temporary_snapshots,
)
from statefold.operators import bisimulation
from statefold.operators.fixpoint import (
    DEFAULT_ROUNDS_BEFORE_DOUBLING,
    DOUBLING,
    FULL,
    WORKLIST,
    Refinement,
)
from statefold.plans.folders import resolve_hadoop_path
from tests.support import plain
from tests.support.samples import make_aut_lines, make_lts, random_graphs
from tests.support.sessions import (
    track_shuffle_metrics,
    inspect_snapshots,
    override_rows_per_task,
    read_text_folder,
)


def run_refinement(lts, **options):
    with Refinement(lts, **options) as refinement:
        return dict(refinement.finish().collect()), refinement


def get_edge_states(edges):
    return sorted({state for src, _, dst in edges for state in (src, dst)})


def make_chain(start, labels):
    return [(start + i, label, start + i + 1) for i, label in enumerate(labels)]


def make_cross_linked_chains(seed):
    """Return two copies of a graph of chains, cycles and a few extra edges, randomly targeting either copy or both."""
    rng, n_states = random.Random(seed), 300
    base_edges = [
        (s, rng.choice("aaaaaaab"), s + 1 if rng.random() > 0.04 else rng.randint(0, s))
        for s in range(n_states)
    ]
    base_edges += [
        (rng.randrange(n_states), rng.choice("ac"), rng.randrange(n_states))
        for _ in range(12)
    ]
    offset_choices = [[0], [1000], [0], [1000], [0, 1000]]
    edges = [
        (s + src_offset, label, d + dst_offset)
        for s, label, d in base_edges
        for src_offset in (0, 1000)
        for dst_offset in rng.choice(offset_choices)
    ]
    return [*edges, (150, "only here", 150)]


def test_worklist_rounds_match_definition_on_random_graphs(spark):
    graphs = list(random_graphs(seed=11, count=300, labels=["a", "a", "b"]))
    states, edges = ([item for graph in graphs for item in graph[i]] for i in (0, 1))
    blocks, refinement = run_refinement(make_lts(spark, states, edges), worklist=True)
    assert refinement.steps[FULL] == 1 < refinement.steps[
        WORKLIST
    ] and blocks == plain.strong_classes(states, edges)
    for states, edges in graphs:
        graph_blocks = plain.map_to_min_key({state: blocks[state] for state in states})
        assert graph_blocks == plain.classes_by_definition(states, edges, "strong")


def test_unaffected_states_are_reassigned_when_in_the_minority(spark):
    # Round 1 splits state 1 from the block of deadlock states, which affects all but one of the "a" states.
    edges = [(1, "b", 0), (2, "a", 0), *((state, "a", 1) for state in range(3, 20))]
    _, refinement = run_refinement(make_lts(spark, range(50), edges), worklist=True)
    assert refinement.efforts == [(17, 17, 1), (0, 0, 0)]


def test_late_rounds_of_large_system_shuffle_and_write_few_rows(spark):
    stable_edges_df = spark.range(200_000).selectExpr(
        "100 + id DIV 8 AS src",
        "concat('x', id % 8) AS label",
        "100 + pmod(hash(id), 25000) AS dst",
    )
    chain_edges = make_chain(0, "aaaaa") + make_chain(10, "aaaaa")
    lts = from_tables(stable_edges_df.union(make_lts(spark, [], chain_edges).rows))
    with override_rows_per_task(
        spark, 225_000 // (spark.sparkContext.defaultParallelism + 1)
    ), Refinement(lts) as refinement:
        refinement.advance()
        row_counts = []
        with track_shuffle_metrics(spark) as get_metrics, inspect_snapshots(
            lambda _, snapshot: row_counts.append(snapshot.rows)
        ):
            while not refinement.stable:
                refinement.advance()
            assert (
                refinement.steps == {FULL: 1, WORKLIST: 5}
                and get_metrics().rows < 1000
                and sum(row_counts) < 1000
            )
        blocks = dict(refinement.finish().collect())
    assert blocks == plain.strong_classes(
        get_edge_states(chain_edges), chain_edges
    ) | dict.fromkeys(range(100, 25_100), 100)


def test_worklist_rounds_split_hubs_and_skip_hub_in_singleton_block(spark):
    leaves = range(100, 700)
    edges = [(hub, "go", leaf) for hub in (50, 51, 52) for leaf in leaves] + [
        (leaf, "a", 0) for leaf in leaves
    ]
    edges += [
        *make_chain(0, "aaa"),
        (50, "go", 1),
        (52, "alone", 52),
        *((n, "a", n) for n in range(700, 1400)),
    ]
    with override_rows_per_task(spark, 700):
        blocks, refinement = run_refinement(
            make_lts(spark, get_edge_states(edges), edges), worklist=True
        )
    assert (
        blocks == plain.strong_classes(blocks, edges)
        and max(stats.n_edges for stats in refinement.efforts) < 1300
    )


def test_reducing_long_chain_takes_logarithmic_steps(spark, tmp_path, monkeypatch):
    def record_refinement(*args, **kwargs):
        refinements.append(Refinement(*args, **kwargs))
        return refinements[-1]

    refinements, n_states = [], 10_000
    monkeypatch.setattr(bisimulation, "Refinement", record_refinement)
    (tmp_path / "chain.aut").write_text(
        "\n".join(make_aut_lines(n_states, make_chain(0, "a" * (n_states - 1))))
    )
    bisimulate_aut_file(spark, str(tmp_path / "chain.aut"), str(tmp_path), reduce=True)
    expected = [
        "(0,dead,0)",
        *(f"({block},a,{(block + 1) % n_states})" for block in range(1, n_states)),
    ]
    assert sorted(read_text_folder(tmp_path / "reduced")) == sorted(expected)
    assert (
        refinements[0].steps[DOUBLING] <= n_states.bit_length() + 1
        and refinements[0].steps[FULL] <= DEFAULT_ROUNDS_BEFORE_DOUBLING + 4
    )


def test_doubling_converges_quickly_on_irregular_chains(spark):
    size = 500
    labels = [f"step {n}" for n in range(size)]
    same_prefix_chains = make_chain(0, [*labels, "left"]) + make_chain(
        1000, [*labels, "right"]
    )
    cycles = [
        (offset + n, "mark" if n == 0 else "r", offset + (n + 1) % size)
        for offset in (2000, 3000)
        for n in range(size)
    ]
    multi_label_chain = [
        edge
        for n in range(4000, 4000 + size)
        for edge in ((n, "b", n + 1), (n, "idle", n), (n, "quit", 9999))
    ]
    bypass_edges = [
        edge
        for n in range(5000, 5490, 50)
        for edge in ((n, "d", n + 1000), (n + 1000, "d", n + 2))
    ]
    forked_chain = (
        make_chain(5000, "d" * size)
        + bypass_edges
        + [(9000, "d", n) for n in range(5000, 5400)]
    )
    edges = (
        same_prefix_chains
        + cycles
        + multi_label_chain
        + forked_chain
        + make_chain(7000, "xy" * size)
    )
    blocks, refinement = run_refinement(
        make_lts(spark, get_edge_states(edges), edges), patience=4
    )
    assert (
        blocks == plain.strong_classes(blocks, edges)
        and sum(refinement.steps.values()) < 30
    )


def test_doubling_does_not_distinguish_single_edge_from_multiple_equivalent_edges(
    spark,
):
    edges = make_cross_linked_chains(seed=1)
    blocks, refinement = run_refinement(
        make_lts(spark, get_edge_states(edges), edges), patience=0
    )
    assert (
        blocks == plain.strong_classes(blocks, edges) and refinement.steps[DOUBLING] > 2
    )
    assert len(set(blocks.values())) < len(blocks)


def test_steps_and_rows_stay_bounded_when_ladder_graph_shares_block_with_chain(spark):
    edges = [
        (n, "a", n + stride) for n in range(160) for stride in (1, 2)
    ] + make_chain(1000, "a" * 100)
    row_counts = []
    with inspect_snapshots(lambda _, snapshot: row_counts.append(snapshot.rows)):
        blocks, refinement = run_refinement(
            make_lts(spark, get_edge_states(edges), edges), patience=4
        )
    assert (
        blocks == plain.strong_classes(blocks, edges)
        and sum(refinement.steps.values()) <= 24
    )
    assert max(row_counts) < 8 * (len(blocks) + len(edges))


def test_high_fan_out_jumps_are_not_doubled(spark):
    layered_edges = [
        (12 * layer + a, "a", 12 * layer + 12 + b)
        for layer in range(10)
        for a in range(12)
        for b in range(12)
    ]
    row_counts = []
    with inspect_snapshots(lambda _, snapshot: row_counts.append(snapshot.rows)):
        blocks, refinement = run_refinement(
            make_lts(spark, range(132), layered_edges), patience=4
        )
    assert blocks == {state: state - state % 12 for state in range(132)}
    assert (
        refinement.steps[DOUBLING] == 1 and max(row_counts) == len(layered_edges) + 132
    )


def test_only_result_snapshot_remains_in_shared_folder(spark):
    edges = make_chain(0, "a" * 12)
    with temporary_snapshots() as scope:
        run_refinement(make_lts(spark, range(13), edges), worklist=True, patience=2)
        path_exists = [
            (fs.exists(path))
            for fs, path in (
                resolve_hadoop_path(spark, snapshot._files) for snapshot in scope.made
            )
        ]
    assert path_exists.count(True) == 1 and path_exists[-1]


def test_empty_lts_returns_no_blocks(spark):
    assert strong_bisimulation(make_lts(spark, [], []), worklist=True).collect() == []
