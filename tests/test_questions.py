"""Tests that state-pair queries match the results of full refinement while avoiding it where possible."""

import pytest

from statefold import from_tables, strong_bisimulation
from statefold.operators import questions
from statefold.operators.fixpoint import Refinement
from statefold.operators.questions import are_bisimilar
from tests.support.samples import frame
from tests.test_fixpoint import get_edge_states

# States of a long chain that makes up most of each test system below.
LONG_CHAIN_STATES = range(100_000, 120_000)


def make_lts_with_long_chain(spark, edges):
    chain_df = spark.range(LONG_CHAIN_STATES.start, LONG_CHAIN_STATES.stop).selectExpr(
        "id AS src", "'a' AS label", "id + 1 AS dst"
    )
    states_df = frame(
        spark,
        [
            (state,)
            for state in get_edge_states(edges)
            if 0 <= state < LONG_CHAIN_STATES.start
        ],
        "state bigint",
    )
    return from_tables(
        chain_df.union(frame(spark, edges, "transitions")),
        states_df.union(chain_df.select("src")),
    )


def make_pairs_df(spark, pairs):
    return frame(spark, pairs, "a bigint, b bigint")


def test_full_refinement_stops_early_once_all_pairs_are_distinguished(
    spark, monkeypatch
):
    def record_refinement(*args):
        refinements.append(Refinement(*args))
        return refinements[-1]

    refinements = []
    monkeypatch.setattr(questions, "Refinement", record_refinement)
    pairs_df = spark.range(
        LONG_CHAIN_STATES.start, LONG_CHAIN_STATES.stop - 3
    ).selectExpr("id AS a", f"{LONG_CHAIN_STATES.stop - 3}L AS b", "0 AS bisimilar")
    result_df = are_bisimilar(make_lts_with_long_chain(spark, []), pairs_df)
    assert result_df.groupBy("bisimilar").count().collect() == [
        (False, len(LONG_CHAIN_STATES) - 3)
    ]
    assert [
        (sum(refinement.steps.values()), refinement.stable)
        for refinement in refinements
    ] == [(4, False)]
