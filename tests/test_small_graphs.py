"""Tests that compare the executor-side graph routines with reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statefold.functions.small_graphs import find_batch_sccs, minimize_batch
from tests.support import plain
from tests.support.samples import make_arrow_table

STATES = [-5, 0, 1, 2, 7, 9, 2**62]
GRAPH_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(STATES), st.sampled_from(["a", ""]), st.sampled_from(STATES)
    ),
    max_size=14,
)


def run_minimize_pack(rows):
    table = make_arrow_table(
        rows, "system bigint, src bigint, label string, dst bigint"
    )
    chunked_table = pa.concat_tables([table.slice(0, 9), table.slice(9)])
    return [
        tuple(row.values())
        for row in minimize_batch(chunked_table, ("system",)).to_pylist()
    ]


def test_minimization_merges_identical_long_chains():
    length = 3000
    rows = [(0, state, None, None) for state in range(2 * length)]
    rows += [
        (0, state, "a", state + 1)
        for state in range(2 * length)
        if (state + 1) % length
    ]
    assert all(
        dst == src % length
        for _, src, label, dst in run_minimize_pack(rows)
        if label is None
    )


@settings(deadline=None, max_examples=500)
@given(GRAPH_STRATEGY.filter(bool))
def test_sccs_match_reference_implementation(edges):
    roots = find_batch_sccs(
        make_arrow_table(edges, "src bigint, label string, dst bigint")
    ).to_pydict()
    assert plain.map_to_min_key(
        dict(zip(roots["state"], roots["root"]))
    ) == plain.strongly_connected_components(roots["state"], edges)
