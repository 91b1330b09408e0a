"""Tests for the equivalences against their definitions and on worst-case graph shapes."""

import random

import pytest

from statefold import from_tables, k_bisimulation, strong_bisimulation
from statefold.operators.bisimulation import markov_lumping, refinement_trace
from statefold.plans.routing import Routes
from tests.support import plain
from tests.support.samples import frame, make_lts, random_graphs
from tests.support.sessions import get_query_plan, override_conf, override_rows_per_task

# Each case holds the state count, the edges, each state's block, and the block count after each round.
KNOWN_CASES = {
    "diamond": (4, "0 a 1; 0 a 2; 1 b 3; 2 b 3", [0, 1, 1, 3], [1, 3, 3]),
    "choice": (
        9,
        "0 a 1; 1 b 2; 1 c 3; 4 a 5; 4 a 6; 5 b 7; 6 c 8",
        [0, 1, 2, 2, 4, 5, 6, 2, 2],
        [1, 5, 6, 6],
    ),
    "cycles": (3, "0 a 0; 1 a 2; 2 a 1", [0, 0, 0], [1, 1]),
    "chain": (5, "0 a 1; 1 a 2; 2 a 3; 3 a 4", [0, 1, 2, 3, 4], [1, 2, 3, 4, 5, 5]),
    "repeats": (5, "0 a 2; 0 a 2; 0 a 3; 1 a 2", [0, 0, 2, 2, 2], [1, 2, 2]),
    "tau_is_ordinary": (5, "0 tau 1; 1 a 2; 3 a 4", [0, 1, 2, 1, 2], [1, 3, 3]),
    "dead_is_ordinary": (2, "0 dead 0", [0, 1], [1, 2, 2]),
}


def parse_edges(text):
    return [
        (int(src), label, int(dst))
        for src, label, dst in map(str.split, text.split(";"))
    ]


@pytest.mark.parametrize(
    ("kind", "classify", "options"),
    [
        ("strong", strong_bisimulation, {}),
    ],
)
def test_matches_definition_on_random_graphs(spark, kind, classify, options):
    graphs = list(random_graphs(seed=7, count=400, labels=["a", "b", "tau", "tau"]))
    states, edges = ([item for graph in graphs for item in graph[i]] for i in (0, 1))
    blocks = dict(classify(make_lts(spark, states, edges), **options).collect())
    for states, edges in graphs:
        graph_blocks = plain.map_to_min_key({state: blocks[state] for state in states})
        assert graph_blocks == plain.classes_by_definition(states, edges, kind)


def test_distinguishes_all_states_of_long_chain(spark):
    lts = make_lts(spark, range(61), [(state, "a", state + 1) for state in range(60)])
    assert all(state == block for state, block in strong_bisimulation(lts).collect())
    assert k_bisimulation(lts, 5).select("block").distinct().count() == 6


def test_split_hub_shares_block_with_equivalent_low_degree_state(spark):
    edges = [
        edge for leaf in range(3, 400) for edge in ((0, "a", leaf), (leaf, "b", 0))
    ] + parse_edges("1 a 2; 2 b 1")
    with override_rows_per_task(spark, 160):
        blocks = dict(strong_bisimulation(make_lts(spark, range(400), edges)).collect())
    assert blocks == dict.fromkeys(range(400), 2) | {0: 0, 1: 0}


def test_refinement_round_shuffles_once(spark, monkeypatch):
    plans, original_save = [], Routes.save

    def record_plan_and_save(routes, values, **metrics):
        save_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(routes.partitions),
        }
        with override_conf(spark, save_conf):
            plans.append(get_query_plan(values))
        return original_save(routes, values, **metrics)

    monkeypatch.setattr(Routes, "save", record_plan_and_save)
    edges_df = (
        spark.range(50_000)
        .selectExpr("id AS src", "'a' AS label", "id + 1 AS dst")
        .where("src % 7 > 0")
    )
    strong_bisimulation(from_tables(edges_df))
    assert plans[-1].count("Exchange") == plans[-1].count("SortMergeJoin") > 0


def test_lumping_compares_probabilities_not_counts(spark):
    edges = parse_edges(
        "0 a 3; 0 b 3; 1 a 3; 1 a 4; 1 b 3; 1 b 4; 2 a 3; 2 a 4; 2 b 3; 2 b 3"
    )
    assert dict(markov_lumping(make_lts(spark, range(5), edges)).collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 3,
    }
