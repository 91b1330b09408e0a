"""In-memory algorithms for batches of graphs already known to be small enough for a single task.

This module is pickled by value, so the package does not need to be installed on the executors.
"""

from __future__ import annotations

import sys
from graphlib import TopologicalSorter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def minimize_batch(pack: pa.Table, scope: tuple[str, ...]) -> pa.Table:
    """Minimise each system in the batch by strong bisimulation.

    A row with a null label represents the state ``src`` and is returned with its block id in ``dst``. All
    other rows are edges, and are replaced by the distinct edges between blocks.
    """
    states = pack.filter(pack["label"].is_null()).sort_by(
        [(name, "ascending") for name in (*scope, "src")]
    )
    edges = pack.filter(pack["label"].is_valid())
    positions = states.select([*scope, "src"]).append_column(
        "position", pa.array(np.arange(len(states)))
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            positions.rename_columns([*scope, endpoint, f"{endpoint}_at"]),
            [*scope, endpoint],
            use_threads=False,
        )
    src = edges["src_at"].to_numpy()
    dst = edges["dst_at"].to_numpy()
    label = _dictionary_codes(edges["label"])

    block = _refine_until_stable(
        _group_rows(*(_dictionary_codes(states[name]) for name in scope))[0],
        src,
        label,
        dst,
    )
    block, min_state_rows = _group_rows(block)
    representatives = states["src"].to_numpy()[min_state_rows][block]
    _, distinct_rows = _group_rows(block[src], label, block[dst])
    reduced_edges = edges.take(distinct_rows).select(pack.column_names)
    return pa.concat_tables(
        [
            _replace(states, dst=representatives),
            _replace(
                reduced_edges,
                src=representatives[src[distinct_rows]],
                dst=representatives[dst[distinct_rows]],
            ),
        ],
        promote_options="default",
    )


def find_batch_sccs(pack: pa.Table) -> pa.Table:
    """Find the strongly connected components of ``(src, dst)`` edges with Tarjan's algorithm.

    Returns ``state, root``, where ``root`` is the representative state of the component.
    """
    states, endpoints = np.unique(
        np.concatenate([pack["src"].to_numpy(), pack["dst"].to_numpy()]),
        return_inverse=True,
    )
    src, dst = np.split(endpoints, 2)
    order, offsets = _build_index(src, len(states))
    targets, offsets = dst[order].tolist(), offsets.tolist()
    lowlink = [0] * len(states)
    root = [-1] * len(states)
    scc_stack = []

    def visit(state: int):
        scc_stack.append(state)
        lowlink[state] = len(scc_stack)
        return state, len(scc_stack), iter(targets[offsets[state] : offsets[state + 1]])

    for start_state in range(len(states)):
        dfs_stack = [] if lowlink[start_state] else [visit(start_state)]
        while dfs_stack:
            state, stack_depth, successors = dfs_stack[-1]
            unvisited = next(
                (target for target in successors if not lowlink[target]), None
            )
            if unvisited is not None:
                dfs_stack.append(visit(unvisited))
                continue
            dfs_stack.pop()
            targets_on_stack = (
                target
                for target in targets[offsets[state] : offsets[state + 1]]
                if root[target] < 0
            )
            lowlink[state] = min(
                [stack_depth, *(lowlink[target] for target in targets_on_stack)]
            )
            while lowlink[state] == stack_depth and len(scc_stack) >= stack_depth:
                root[scc_stack.pop()] = state
    return pa.table({"state": states, "root": states[root]})


def find_batch_weak_components(pack: pa.Table) -> pa.Table:
    """Find the weakly connected components of ``(src, dst)`` edges.

    Returns ``state, island``, where ``island`` is the smallest state id in the component.
    """
    states, endpoints = np.unique(
        np.concatenate([pack["src"].to_numpy(), pack["dst"].to_numpy()]),
        return_inverse=True,
    )
    (src, dst), root = np.split(endpoints, 2), np.arange(len(states))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_cross_edge = root[src] != root[dst]
        src = root[src[is_cross_edge]]
        dst = root[dst[is_cross_edge]]
    return pa.table({"state": states, "island": states[root]})


def refine_batch_branching(pack: pa.Table) -> pa.Table:
    """Run one round of branching bisimulation refinement and return ``state, old_hi, old_lo, hi, lo``.

    Internal transitions must be acyclic. Each state has one row flagged ``own`` that holds its old signature, plus one
    row per edge. Every row contributes a digest to the new signature. For an internal edge, ``step`` is the target
    state, which must also be in the batch; otherwise it is the state itself.
    """
    state_rows = pack.filter(pack["own"]).sort_by("state")
    states = state_rows["state"].to_numpy()
    old_block = _group_rows(
        state_rows["old_hi"].to_numpy(), state_rows["old_lo"].to_numpy()
    )[0]
    src, dst = (
        np.searchsorted(states, pack[endpoint].to_numpy())
        for endpoint in ("state", "step")
    )
    row_digests = np.column_stack([pack["hi"].to_numpy(), pack["lo"].to_numpy()])
    is_inert = (src != dst) & (old_block[src] == old_block[dst])
    rows = np.flatnonzero(~is_inert)
    rows = rows[_group_rows(src[rows], *row_digests[rows].T)[1]]
    offsets = np.searchsorted(src[rows], np.arange(len(states) + 1))
    signatures = np.bitwise_xor.reduceat(row_digests[rows], offsets[:-1])
    signatures = _propagate_inert_signatures(
        signatures, row_digests[rows], offsets.tolist(), src[is_inert], dst[is_inert]
    )
    return _replace(
        state_rows.select(["state", "old_hi", "old_lo", "hi", "lo"]),
        hi=signatures[:, 0],
        lo=signatures[:, 1],
    )


def _propagate_inert_signatures(
    base_signatures: np.ndarray,
    row_digests: np.ndarray,
    offsets: list[int],
    src: np.ndarray,
    dst: np.ndarray,
) -> np.ndarray:
    """Update ``base_signatures`` for states with inert edges ``src, dst``, in reverse topological order.

    An inert edge counts as a transition to its target's new signature. A state inherits that signature if all its other
    transitions are a subset of the target's. This implements the inductive signatures of Martens and Laveaux.
    """
    signatures, digests = (
        rows.view("V16").ravel() for rows in (base_signatures, row_digests)
    )
    inert_successors: dict[int, list[int]] = {}
    for source, successor in zip(src.tolist(), dst.tolist()):
        inert_successors.setdefault(source, []).append(successor)
    resolved: dict[int, tuple[tuple[bytes], set]] = {}
    for state in TopologicalSorter(inert_successors).static_order():
        targets = dict(
            resolved[successor] for successor in inert_successors.get(state, ())
        )
        transitions = {*digests[offsets[state] : offsets[state + 1]].tolist(), *targets}
        for target_key, target_transitions in targets.items():
            if len(transitions) <= len(
                target_transitions
            ) + 1 and transitions - target_transitions == {target_key}:
                resolved[state] = target_key, target_transitions
                break
        else:
            signature = signatures[state].tobytes()
            if targets:
                signature = blake2b(
                    signature
                    + b"".join(sorted(target_sig for (target_sig,) in targets)),
                    digest_size=16,
                ).digest()
            resolved[state] = (signature,), transitions
    updated_signatures = base_signatures.copy()
    updated_signatures[list(inert_successors)] = np.frombuffer(
        b"".join(resolved[state][0][0] for state in inert_successors), np.int64
    ).reshape(-1, 2)
    return updated_signatures


def _refine_until_stable(
    block: np.ndarray, src: np.ndarray, label: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Refine the partition ``block`` to a fixpoint, revisiting only the predecessors of states that changed block."""
    outgoing = _build_index(src, len(block))
    incoming = _build_index(dst, len(block))
    block_size = np.bincount(block, minlength=len(block))
    n_blocks = block.max() + 1
    rng = np.random.default_rng(0)
    frontier = np.unique(src)
    while len(frontier):
        edges = _lookup_rows(frontier, *outgoing)
        transition_id, _ = _group_rows(label[edges], block[dst[edges]])
        _, distinct_rows = _group_rows(src[edges], transition_id)
        transition_hashes = rng.integers(
            2**64, size=(transition_id.max() + 1, 2), dtype=np.uint64
        )
        digests = np.bitwise_xor.reduceat(
            transition_hashes[transition_id[distinct_rows]],
            np.searchsorted(src[edges[distinct_rows]], frontier),
        )
        subblock, first_rows = _group_rows(block[frontier], *digests.T)

        # States outside the frontier keep the block id. If there are none, the largest sub-block keeps it.
        parent = block[frontier[first_rows]]
        subblock_size = np.bincount(subblock)
        np.subtract.at(block_size, parent, subblock_size)
        size_order = np.lexsort((-subblock_size, parent))
        largest = size_order[_group_rows(parent[size_order])[1]]
        needs_new_id = np.ones(len(parent), dtype=bool)
        needs_new_id[largest] = block_size[parent[largest]] > 0
        assigned_block = np.where(
            needs_new_id, n_blocks + np.cumsum(needs_new_id) - 1, parent
        )
        n_blocks += needs_new_id.sum()
        block_size[assigned_block], block[frontier] = (
            subblock_size,
            assigned_block[subblock],
        )
        frontier = np.unique(
            src[_lookup_rows(frontier[needs_new_id[subblock]], *incoming)]
        )
    return block


def _group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows. Return each row's group id (its zero-based dense rank) and each group's first row index."""
    order = np.lexsort(columns[::-1])
    is_group_start = np.zeros(len(order), dtype=bool)
    is_group_start[:1] = True
    for column in columns:
        sorted_values = column[order]
        is_group_start[1:] |= sorted_values[1:] != sorted_values[:-1]
    group_ids = np.empty(len(order), dtype=np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


def _build_index(keys: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a CSR-style index: the row indices sorted by key, and the start offset of each key."""
    return np.argsort(keys, kind="stable"), np.concatenate(
        [[0], np.cumsum(np.bincount(keys, minlength=n_keys))]
    )


def _lookup_rows(
    keys: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the row indices for ``keys`` from an index created by ``_build_index``."""
    counts = offsets[keys + 1] - offsets[keys]
    return order[
        np.repeat(offsets[keys] - np.cumsum(counts) + counts, counts)
        + np.arange(counts.sum())
    ]


def _dictionary_codes(column: pa.ChunkedArray) -> np.ndarray:
    return column.dictionary_encode().combine_chunks().indices.to_numpy()


def _replace(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )
