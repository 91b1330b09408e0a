"""Checkpointed partition refinement that can resume across Spark applications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statefold.functions.digests import digest, set_digest
from statefold.model import Lts
from statefold.operators.blocks import assign_blocks_by
from statefold.operators.fixpoint import Refinement
from statefold.operators.refinement import initial_signatures
from statefold.sources.sinks import REPLACE, OutputFolder
from statefold.sources.versioned import AppendTable

_DIGEST = "struct<hi: bigint, lo: bigint>"


@dataclass(frozen=True)
class RefinementProgress:
    """The ``partition`` after round ``last_round``, from a run that resumed after round ``resumed_from``."""

    partition: DataFrame
    resumed_from: int
    last_round: int
    finished: bool


def refine_with_checkpoints(
    lts: Lts, output: str, *, stop_after: int | None = None, save_every: int = 1
) -> RefinementProgress:
    """Compute strong bisimulation of one system, resuming from the latest checkpoint under ``output``.

    Round n is checkpointed to ``rounds/version=n``; partially written checkpoints are ignored. The final partition
    is written to ``blocks``. Raises ``ValueError`` if the checkpoints belong to a different system.

    Args:
        stop_after: Return once this round is checkpointed, even if the partition has not converged.
        save_every: Checkpoint interval in rounds. Larger values are faster, but a failure can lose that many rounds.
    """
    if save_every < 1:
        raise ValueError(f"save_every must be at least 1, got {save_every}")
    _record_or_verify_digest(lts, output)
    rounds_table = AppendTable(
        lts.spark, f"{output}/rounds", f"state bigint, signature {_DIGEST}"
    )

    def load_signatures(round_no: int) -> DataFrame:
        return (
            rounds_table.read([round_no]).drop("version")
            if round_no
            else initial_signatures(lts)
        )

    resumed_from = last_round = max(rounds_table.versions(), default=0)
    finished = False
    if stop_after is None or stop_after > resumed_from:
        with Refinement(lts, load_signatures(resumed_from)) as refinement:
            for last_round, _ in enumerate(
                refinement.single_rounds(), start=resumed_from + 1
            ):
                finished = refinement.stable
                if (
                    finished
                    or last_round == stop_after
                    or (last_round - resumed_from) % save_every == 0
                ):
                    rounds_table.append(last_round, refinement.signatures)
                if last_round == stop_after:
                    break
    partition_df = assign_blocks_by(load_signatures(last_round), "signature").drop(
        "signature"
    )
    if finished:
        partition_df = OutputFolder(output, REPLACE).write_table("blocks", partition_df)
    return RefinementProgress(partition_df, resumed_from, last_round, finished)


def _record_or_verify_digest(lts: Lts, output: str) -> None:
    """Record the digest of ``lts`` under ``output`` on the first run, and verify that it matches on later runs."""
    digests_df = lts.edges.select(digest("src", "label", "dst").alias("item")).union(
        lts.states.select(digest("state"))
    )
    fingerprint_df = digests_df.agg(set_digest(col("item")).alias("system"))
    fingerprint_table = AppendTable(lts.spark, f"{output}/input", f"system {_DIGEST}")
    if not fingerprint_table.versions():
        fingerprint_table.append(0, fingerprint_df)
    elif fingerprint_table.read().first().system != fingerprint_df.first().system:
        raise ValueError(f"{output} holds the progress of a different system")
