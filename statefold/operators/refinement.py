"""Signature-based partition refinement, the core loop shared by all bisimulation variants.

In each round, a state's signature becomes the digest of its previous signature and its set of
moves, where a move is a label paired with the signature of the edge's target. States with equal
signatures form a block. Rounds only ever split blocks, and once a round splits none, the blocks are
the coarsest bisimulation that refines the starting partition.

The edges are partitioned by target once, so each round costs one shuffle of fixed-width moves. Skew adds
shuffles: one of the signatures if a state has too many incoming edges for one task, and another if a
state has too many outgoing edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, expr, lit, when, xxhash64

from statefold.functions.digests import (
    digest,
    empty_digest,
    fraction_digits,
    nullable_digest,
)
from statefold.model import Lts, join_state_columns
from statefold.operators.blocks import with_move_digest
from statefold.plans.checkpoints import Snapshot, materialize, temporary_snapshots
from statefold.plans.routing import Routes
from statefold.plans.sizing import choose_partition_count, choose_fixed_partition_count


@dataclass(frozen=True)
class RefinementRound:
    """The signatures produced by round ``number`` and by the previous round."""

    number: int
    scope: tuple[str, ...]
    saved: Snapshot
    partitions: int

    @property
    def history(self) -> DataFrame:
        """``scope..., state, previous, signature``: the signatures before and after this round."""
        return self.saved.frame.selectExpr(
            *self.scope,
            "state",
            "named_struct('hi', old_hi, 'lo', old_lo) AS previous",
            "struct(hi, lo) AS signature",
        )

    @property
    def signatures(self) -> DataFrame:
        """``scope..., state, signature`` after this round."""
        return self.history.drop("previous")

    @cached_property
    def stable(self) -> bool:
        """Whether refinement has converged: this round split no block, so no later round will."""
        blocks = self.saved.frame.groupBy(*self.scope, "old_hi", "old_lo")
        split_flags = blocks.agg(
            expr("min(hi) < max(hi) OR min(lo) < max(lo) AS was_split")
        )
        split_blocks = materialize(
            split_flags.where("was_split"), self.partitions, bulk=True
        )
        split_blocks.discard()
        return split_blocks.rows == 0


def initial_signatures(lts: Lts, observe: Sequence[Column | str] = ()) -> DataFrame:
    """Return the round 0 signatures: a single block, or one block per value of the state columns ``observe``."""
    signature = nullable_digest(*observe) if observe else empty_digest()
    return lts.states.select(*lts.key("state"), signature.alias("signature"))


def refine(
    lts: Lts,
    start: DataFrame | None = None,
    *,
    stride: int | None = None,
    max_rounds: int | None = None,
    stop_when_stable: bool = True,
    keep: bool = False,
) -> Iterator[RefinementRound]:
    """Yield every ``stride``-th round until refinement converges or reaches ``max_rounds``.

    Args:
        start: The signatures to refine. Defaults to a single block.
        stride: Number of rounds per job. Defaults to the value ``Routes`` recommends for a system of this size.
        keep: Keep every yielded round readable. Otherwise each is deleted once the next is ready.
    """
    if stride is not None and stride < 1:
        raise ValueError(f"stride must be at least 1, got {stride}")
    with build_move_routes(lts) as routes:
        signatures = routes.prepare(initial_signatures(lts) if start is None else start)
        completed_rounds, latest, stride = 0, None, stride or routes.stride
        while completed_rounds != max_rounds and not (
            latest and stop_when_stable and latest.stable
        ):
            n_rounds = (
                stride
                if max_rounds is None
                else min(stride, max_rounds - completed_rounds)
            )
            previous, latest = latest, run_full_rounds(
                routes, signatures, n_rounds, completed_rounds
            )
            if previous and not keep:
                previous.saved.discard()
            completed_rounds, signatures = latest.number, latest.signatures
            yield latest


def run_full_rounds(
    routes: Routes,
    signatures: DataFrame,
    n_rounds: int,
    completed_rounds: int = 0,
    by_share: bool = False,
) -> RefinementRound:
    """Refine the ``signatures`` of round ``completed_rounds`` for ``n_rounds`` more rounds in one job.

    Each round processes every link of ``routes``, as returned by ``build_move_routes``.
    """
    values = signatures.select(*routes.scope, "state", "signature.*")
    update_signatures = make_signature_updater(routes, by_share)
    for _ in range(n_rounds):
        values = update_signatures(routes.deliver(values))
    return RefinementRound(
        completed_rounds + n_rounds,
        routes.scope,
        routes.save(values),
        routes.partitions,
    )


def refine_by(
    lts: Lts,
    compute_moves: Callable[[DataFrame], DataFrame],
    rows: int | None,
    start: DataFrame | None = None,
) -> Iterator[RefinementRound]:
    """Yield rounds like ``refine``, for moves that depend on more than the signature of each edge's target.

    Args:
        compute_moves: Maps signatures to rows of ``scope..., src`` and the columns that describe a move.
        rows: Estimated number of rows read per round, if known.
        start: The signatures to refine. Defaults to a single block.
    """
    signatures = initial_signatures(lts) if start is None else start
    latest = None
    while not (latest and latest.stable):
        with temporary_snapshots() as snapshots:
            values = (
                with_move_digest(signatures, compute_moves(signatures), lts.scope)
                .withColumn("refined", digest("signature", "moves"))
                .selectExpr(
                    *lts.key("state"),
                    "signature.hi AS old_hi",
                    "signature.lo AS old_lo",
                    "refined.*",
                )
            )
            saved = snapshots.keep(
                materialize(
                    values,
                    (
                        None
                        if rows is None
                        else choose_fixed_partition_count(lts.spark, rows)
                    ),
                )
            )
        if latest:
            latest.saved.discard()
        latest = RefinementRound(
            latest.number + 1 if latest else 1,
            lts.scope,
            saved,
            choose_partition_count(lts.spark, saved.rows),
        )
        signatures = latest.signatures
        yield latest


def build_move_routes(lts: Lts, by_share: bool = False) -> Routes:
    """Build routes that send signatures from each edge's target to its source, with labels replaced by digests."""
    if by_share:
        edges = materialize(lts.edges, bulk=True).frame
        degrees = edges.groupBy(*lts.scope, col("src").alias("state")).count()
        links = edges_to_links(
            join_state_columns(edges, "src", degrees, lts.scope, degree="count")
        )
    else:
        links = (
            edges_to_links(lts.rows)
            if lts.by_target is None
            else lts.by_target.converted(edges_to_links, ["sender"])
        )
    return Routes(lts.states, links, lts.scope)


def edges_to_links(edges: DataFrame) -> DataFrame:
    label_digest_cols = {
        f"label_{half}": digest("label")[half] for half in ("hi", "lo")
    }
    return (
        edges.withColumns(label_digest_cols)
        .drop("label")
        .withColumnsRenamed({"dst": "sender", "src": "receiver"})
    )


def move_digest_columns() -> list[Column]:
    """Return the ``hi, lo`` columns of a message: its move digest, or the state's signature for an ``own`` row."""
    return [
        expr("if(own, hi, xxhash64(label_hi, hi, lo)) AS hi"),
        expr("if(own, lo, xxhash64(label_lo, lo, hi)) AS lo"),
    ]


def signature_xor_term(half: str, move_hash: Column) -> Column:
    """Return the XOR term that a distinct ``move_digest_columns`` row contributes to ``half`` of the new signature."""
    return when(col("own"), xxhash64(lit(half), "hi", "lo")).otherwise(move_hash)


def make_signature_updater(
    routes: Routes, by_share: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes each state's new signature from the messages delivered in a round.

    Digests are stored as two flat columns here, which hash and shuffle faster than a struct. The row
    flagged ``own`` holds the state's previous signature instead of a move. A dangling edge endpoint
    has no such row, so it is not assigned a signature and does not send one.
    """
    aggregate_moves = make_move_aggregator(routes, routes.partitions, by_share)
    return lambda messages: aggregate_moves(messages).where("old_hi IS NOT NULL")


def make_move_aggregator(
    routes: Routes, partitions: int, by_share: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that aggregates messages into one ``hi, lo`` digest per receiver.

    ``old_hi, old_lo`` come from the receiver's ``own`` row and are null if it has none.
    """
    key_cols = [col(name) for name in (*routes.scope, "state")]
    is_own = col("own")
    move_cols = [*move_digest_columns(), *([col("degree")] if by_share else [])]
    partial_aggs, final_aggs = [], []
    for half in ("hi", "lo"):
        move_hash = (
            xxhash64(half, *fraction_digits("count", "degree"))
            if by_share
            else col(half)
        )
        partial_aggs.append(F.max(when(is_own, col(half))).alias(f"old_{half}"))
        partial_aggs.append(bit_xor(signature_xor_term(half, move_hash)).alias(half))
        final_aggs += [
            F.max(f"old_{half}").alias(f"old_{half}"),
            bit_xor(half).alias(half),
        ]

    def aggregate_moves(messages: DataFrame) -> DataFrame:
        moves = messages.select(*key_cols, is_own, *move_cols)
        hot_keys = routes.hot_receivers
        partition_cols = key_cols
        if hot_keys is not None:
            # Salt hot keys by move digest so that duplicates share a bucket and a state's buckets are disjoint.
            moves = moves.join(broadcast(hot_keys), [*routes.scope, "state"], "left")
            moves = moves.withColumn("lane", expr("pmod(hi, coalesce(lanes, 1))")).drop(
                "lanes"
            )
            partition_cols = [*key_cols, col("lane")]
        moves = moves.repartition(partitions, *partition_cols)
        distinct_moves = (
            moves.groupBy(*moves.columns).count() if by_share else moves.distinct()
        )
        signatures = distinct_moves.groupBy(*partition_cols).agg(*partial_aggs)
        return (
            signatures
            if hot_keys is None
            else signatures.groupBy(*key_cols).agg(*final_aggs)
        )

    return aggregate_moves
