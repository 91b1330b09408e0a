"""Refine a partition until it is a bisimulation, choosing the cheapest strategy at each step.

- *Full* rounds scan every edge. They work best while most blocks are splitting, and for systems that fit in a single
  task, where they cost little more than the job startup overhead.
- *Narrow* (incremental) rounds read only the edges into blocks that have just split. Larger systems switch to them
  once a large enough fraction of the states is in blocks that did not split.
- *Worklist* rounds read only the neighbourhood of the states that changed block, at the cost of a second copy of the
  edges. Systems that need several waves of tasks switch to them permanently if their large blocks lose only a few
  states each.
- *Doubling* steps traverse long chains by pointer doubling. They are attempted after many rounds without convergence,
  with exponential backoff if they make no progress.

No strategy ever separates bisimilar states, and refinement always ends with a round that splits no block, so the
result does not depend on which strategies are used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.model import Lts
from statefold.operators.chains import refine_by_pointer_doubling
from statefold.operators.narrowing import (
    IncrementalRefiner,
    history_with_block_ids,
    find_split_blocks,
)
from statefold.operators.refinement import (
    RefinementRound,
    run_full_rounds,
    initial_signatures,
    build_move_routes,
)
from statefold.operators.worklist import RoundStats, Worklist, find_splits
from statefold.plans.checkpoints import Snapshot, materialize
from statefold.plans.joins import skew_join
from statefold.plans.routing import STATES_PER_CHANGE

FULL = "full"
NARROW = "narrow"
WORKLIST = "worklist"
DOUBLING = "doubling"

# Systems without long chains usually converge within this many rounds.
DEFAULT_ROUNDS_BEFORE_DOUBLING = 20
# After doubling has been effective, the next chain tends to appear within this many rounds.
_MIN_ROUNDS_BEFORE_DOUBLING = 4
# A narrow round is cheaper than a full round if the split blocks contain at most this fraction of the states.
_INCREMENTAL_THRESHOLD = 2 / 3


class Refinement:
    """Refines the blocks of ``lts`` from the ``start`` signatures to the coarsest bisimulation that respects them.

    Use as a context manager; on exit, all data except the result of ``finish`` is deleted.

    Args:
        worklist: True switches to worklist rounds immediately, and False never uses them. By default, narrow or
            worklist rounds are used when they are cheaper.
        patience: The number of rounds before the first pointer doubling attempt. None disables doubling.
        by_share: Whether each move also includes the fraction of the state's edges that produce it.

    Attributes:
        stable: Whether the partition has converged.
        steps: The number of steps run with each strategy.
        efforts: Statistics for each worklist round.
    """

    def __init__(
        self,
        lts: Lts,
        start: DataFrame | None = None,
        *,
        worklist: bool | None = None,
        patience: int | None = DEFAULT_ROUNDS_BEFORE_DOUBLING,
        by_share: bool = False,
    ):
        self._scope = lts.scope
        self._routes = build_move_routes(lts, by_share)
        self._by_share = by_share
        self._signatures = self._routes.prepare(
            initial_signatures(lts) if start is None else start
        )
        self._saved: Snapshot | None = None
        self._late: IncrementalRefiner | Worklist | None = None
        self._may_narrow = worklist is None and self._routes.is_large
        self._may_change = (
            self._routes.takes_several_waves if worklist is None else worklist
        )
        self._must_change = bool(worklist)
        self._patience, self._waited = patience, 0
        self.stable = False
        self.steps: Counter[str] = Counter()
        self.efforts: list[RoundStats] = []

    def __enter__(self) -> Refinement:
        return self

    def __exit__(self, *exc_info) -> None:
        self._hold(None)
        if self._late:
            self._late.close()
        self._routes.__exit__(*exc_info)

    @property
    def signatures(self) -> DataFrame:
        """``scope..., state, signature``, valid until the next step. Different signatures imply non-bisimilar states."""
        return self._late.signatures if self._late else self._signatures

    def advance(self) -> None:
        """Run the next batch of refinement steps."""
        if self._patience is not None and self._waited >= self._patience:
            self._double()
        self._run_rounds(self._routes.stride)

    def single_rounds(self) -> Iterator[DataFrame]:
        """Run the remaining rounds one at a time, without doubling, and yield the ``signatures`` each one changes."""
        while not self.stable:
            n_full_rounds = self.steps[FULL]
            self._run_rounds(1)
            yield (
                self._late.moved
                if self.steps[FULL] == n_full_rounds
                else self.signatures
            )

    def finish(self) -> DataFrame:
        """Run to convergence and return the partition as ``scope..., state, block``."""
        while not self.stable:
            self.advance()
        # Flatten the digest: plain columns are much faster to group, shuffle and sort than a struct.
        members = self.signatures.select(*self._scope, "state", "signature.*")
        block_key = ["hi", "lo", *self._scope]
        block_ids = members.groupBy(*block_key).agg(F.min("state").alias("block"))
        return materialize(
            skew_join(members, block_ids, block_key).select(
                *self._scope, "state", "block"
            )
        ).frame

    def _run_rounds(self, stride: int) -> None:
        if isinstance(self._late, IncrementalRefiner) and self._late.is_wasteful:
            self._stop_narrowing()
        if isinstance(self._late, IncrementalRefiner):
            self._late.advance()
            self._count(NARROW, 1, self._late.stable)
        elif self._late:
            self.efforts.append(self._late.advance())
            self._count(WORKLIST, 1, self._late.stable)
        else:
            self._run_full_rounds(1 if self._may_narrow or self._may_change else stride)

    def _run_full_rounds(self, n_rounds: int) -> None:
        routes = self._routes
        last_round = run_full_rounds(
            routes, self._signatures, n_rounds, by_share=self._by_share
        )
        self._signatures = last_round.signatures
        self._hold(last_round.saved)
        if not (self._may_narrow or self._may_change):
            self._count(FULL, n_rounds, last_round.stable)
            return
        splits = find_split_blocks(
            history_with_block_ids(last_round), last_round.saved.rows
        )
        self._count(FULL, n_rounds, splits.rows == 0)
        if (
            splits.rows
            and self._may_narrow
            and splits.metrics["n_members"]
            <= _INCREMENTAL_THRESHOLD * last_round.saved.rows
        ):
            self._late = IncrementalRefiner(routes, last_round, splits, self._by_share)
        elif splits.rows and self._may_change:
            self._late = self._worklist_after(last_round, splits.metrics["least_moved"])
        if self._late:
            self._hold(None)
        splits.discard()

    def _worklist_after(
        self, last_round: RefinementRound, min_moved: int
    ) -> Worklist | None:
        """Return a worklist if few enough states changed block, otherwise None.

        The exact count is skipped if the lower bound ``min_moved`` already exceeds the threshold.
        """
        max_moved = last_round.saved.rows // (
            1 if self._must_change else STATES_PER_CHANGE
        )
        if min_moved > max_moved:
            return None
        splits = find_splits(last_round.history, self._scope, self._routes.partitions)
        use_worklist = splits.metrics["n_moved"] <= max_moved
        worklist = (
            Worklist(self._routes, last_round.history, splits, self._by_share)
            if use_worklist
            else None
        )
        splits.discard()
        return worklist

    def _stop_narrowing(self) -> None:
        self._hold(materialize(self._late.signatures, bulk=True))
        self._late.close()
        self._signatures, self._late, self._may_narrow = self._saved.frame, None, False

    def _double(self) -> None:
        scope, links = self._scope, self._routes.links
        edges = links.frame.where("NOT own").selectExpr(
            *scope, "receiver AS src", "label_hi AS label", "sender AS dst"
        )
        refined, n_steps = refine_by_pointer_doubling(
            edges, self.signatures, scope, links.rows
        )
        if refined and self._late:
            self._late.adopt(refined.frame.select(*scope, "state", "signature"))
            refined.discard()
        elif refined:
            self._signatures = refined.frame.select(*scope, "state", "signature")
            self._hold(refined)
        self.steps[DOUBLING] += n_steps
        was_effective = 2 ** (n_steps - 1) > DEFAULT_ROUNDS_BEFORE_DOUBLING
        self._patience, self._waited = (
            _MIN_ROUNDS_BEFORE_DOUBLING if was_effective else max(1, 2 * self._patience)
        ), 0

    def _count(self, strategy: str, n_rounds: int, stable: bool) -> None:
        self.steps[strategy] += n_rounds
        self._waited += n_rounds
        self.stable = stable

    def _hold(self, snapshot: Snapshot | None) -> None:
        if self._saved:
            self._saved.discard()
        self._saved = snapshot
