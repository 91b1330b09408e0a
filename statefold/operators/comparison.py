"""Compare the behaviour of models in a library: a family scoped by ``file_id``, with one initial state per model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from statefold.model import TAU, Lts, join_state_columns
from statefold.operators.bisimulation import strong_bisimulation
from statefold.operators.reduction import (
    minimize,
    reduce_by,
    with_small_systems_reduced,
)
from statefold.operators.silent import SilentSteps
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.plans.ordering import number_rows


@dataclass(frozen=True)
class BehaviourIndex:
    """Equivalence classes computed once over the states of all models, so that each comparison is a lookup.

    Attributes:
        pooled: The disjoint union of the models. Models that fit in one task are reduced first.
        partition: The bisimilarity classes of ``pooled``.
    """

    pooled: Lts
    partition: DataFrame

    @classmethod
    def of(cls, models: Lts) -> BehaviourIndex:
        combined = with_small_systems_reduced(models).side_by_side()
        return cls(combined, strong_bisimulation(combined))

    @property
    def starts(self) -> DataFrame:
        """``file_id, start``: the equivalence class of each model's initial state."""
        initial_states = join_state_columns(
            self.pooled.states.where("is_initial"),
            "state",
            self.partition,
            start="block",
        )
        return initial_states.select("file_id", "start")

    def merged(self) -> Lts:
        """Return the quotient system, with one state per class."""
        return reduce_by(self.pooled, self.partition).system

    def with_starts(self, requests: DataFrame) -> DataFrame:
        """Add ``left_start`` and ``right_start``, null where ``left_file`` or ``right_file`` is not a known model."""
        starts = materialize(self.starts).frame
        for side in ("left", "right"):
            requests = skew_join(
                requests,
                starts.toDF(f"{side}_file", f"{side}_start"),
                [f"{side}_file"],
                "left",
            )
        return requests


def compare_models(models: Lts, requests: DataFrame) -> DataFrame:
    """Add ``equivalent``: whether the initial states of ``left_file`` and ``right_file`` are bisimilar."""
    with_start_classes = BehaviourIndex.of(models).with_starts(requests)
    return with_start_classes.select(
        *requests.columns, expr("left_start = right_start AS equivalent")
    )


def compare_models_weakly(
    models: Lts, requests: DataFrame, internal_label: str = TAU
) -> DataFrame:
    """Add ``weak`` and ``branching``: whether the two files are bisimilar in each sense, null unless both are in ``models``."""
    combined = minimize(models).system.side_by_side().materialized()
    silent_steps = SilentSteps(combined, internal_label)
    for name, classes in (
        ("weak", silent_steps.weak_classes()),
        ("branching", silent_steps.branching_classes()),
    ):
        with_start_classes = BehaviourIndex(combined, classes).with_starts(requests)
        requests = with_start_classes.select(
            *requests.columns, expr(f"left_start = right_start AS {name}")
        )
    return requests


def equivalent_model_groups(models: Lts) -> DataFrame:
    """Return ``file_id, representative, n_files``: the smallest ``file_id`` among equivalent models, and their count."""
    starts = materialize(BehaviourIndex.of(models).starts).frame
    groups = starts.groupBy("start").agg(
        F.min("file_id").alias("representative"), count("*").alias("n_files")
    )
    return skew_join(starts, groups, ["start"]).drop("start")


def revision_changes(models: Lts, uploads: DataFrame) -> DataFrame:
    """Compare each revision of a model with the previous one, ordered by ``uploaded_at`` and ``file_id``.

    Returns ``file_id, model_id, previous_file, same_behaviour, n_gained, n_lost``. The last two count the
    equivalence classes, reachable or not, found only in the newer file and only in the older file, respectively.
    """
    revisions = uploads.where("model_id IS NOT NULL").join(
        models.initial_states, "file_id", "left_semi"
    )
    sort_cols = ["model_id", "uploaded_at", "file_id"]
    ranked = number_rows(revisions.select(*sort_cols), sort_cols, "rank")
    predecessors = ranked.selectExpr(
        "model_id", "rank + 1 AS rank", "file_id AS previous_file"
    )
    revision_pairs = materialize(
        ranked.join(predecessors, ["model_id", "rank"]).select(
            "file_id", "model_id", "previous_file"
        )
    ).frame

    # Combine each revision pair into one system, mapping the older file's states to negative ids (XOR with -1).
    file_masks = revision_pairs.selectExpr(
        "file_id AS revision",
        "stack(2, file_id, 0L, previous_file, -1L) AS (file_id, mirror)",
    )
    paired_systems = Lts(
        skew_join(models.states, file_masks, ["file_id"]).selectExpr(
            "revision", "state ^ mirror AS state", "is_initial"
        ),
        skew_join(models.transitions, file_masks, ["file_id"]).selectExpr(
            "revision", "src ^ mirror AS src", "label", "dst ^ mirror AS dst"
        ),
        ("revision",),
    )
    changes = (
        minimize(paired_systems)
        .members.groupBy("revision", "block")
        .agg(F.max("state").alias("largest"), count_if("is_initial").alias("n_initial"))
        .groupBy(col("revision").alias("file_id"))
        .agg(
            expr("max(n_initial) = 2 AS same_behaviour"),
            expr("count_if(block >= 0) AS n_gained"),
            expr("count_if(largest < 0) AS n_lost"),
        )
    )
    return revision_pairs.join(changes, "file_id")
