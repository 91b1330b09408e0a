"""Consecutive label pairs: an edge labelled ``first`` ends in the state where an edge labelled ``second`` starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least

from statefold.model import Lts
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import many_to_many_join, skew_join

_LABEL_PAIR_COLUMNS = ["first", "second"]

# A state is a hub if its incoming and outgoing label counts both exceed this. Hubs have too many pairs to precompute.
_HUB_LABEL_THRESHOLD = 32


def consecutive_labels(lts: Lts) -> DataFrame:
    """Return all distinct consecutive label pairs as ``scope..., first, second``."""
    incoming, outgoing = _split_by_direction(_get_incident_labels(lts))
    return (
        many_to_many_join(incoming, outgoing, lts.key("state")).drop("state").distinct()
    )


class SuccessionIndex:
    """Index for checking whether label pairs can occur consecutively in one system, in space linear in its edges.

    Pairs are precomputed for non-hub states. Hubs store their incoming and outgoing labels separately, and
    are only checked for queried pairs that are missing from the precomputed set.
    """

    def __init__(self, lts: Lts):
        lts.require_single()
        incident_labels = _get_incident_labels(lts)
        min_label_count = least(count_if("arrives"), count_if(~col("arrives")))
        hubs = materialize(
            incident_labels.groupBy("state")
            .agg(min_label_count.alias("n"))
            .where(col("n") > _HUB_LABEL_THRESHOLD)
        ).frame
        non_hub_pairs = skew_join(
            *_split_by_direction(
                skew_join(incident_labels, hubs, ["state"], "left_anti")
            ),
            ["state"],
        )
        self._listed = materialize(
            non_hub_pairs.select(*_LABEL_PAIR_COLUMNS).distinct()
        ).frame
        self._arrivals, self._departures = _split_by_direction(
            materialize(skew_join(incident_labels, hubs, ["state"], "left_semi")).frame
        )

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``first`` action can never be directly followed by their ``second``."""
        unmatched = materialize(
            skew_join(df, self._listed, _LABEL_PAIR_COLUMNS, "left_anti")
        ).frame
        hub_candidates = skew_join(
            unmatched.select(*_LABEL_PAIR_COLUMNS).distinct(), self._arrivals, ["first"]
        )
        hub_pairs = (
            skew_join(
                hub_candidates, self._departures, ["second", "state"], "left_semi"
            )
            .select(*_LABEL_PAIR_COLUMNS)
            .distinct()
        )
        return skew_join(unmatched, hub_pairs, _LABEL_PAIR_COLUMNS, "left_anti")


def _get_incident_labels(lts: Lts) -> DataFrame:
    incident_labels = lts.transitions.selectExpr(
        *lts.scope, "stack(2, dst, true, src, false) AS (state, arrives)", "label"
    )
    return materialize(incident_labels.distinct(), bulk=True).frame


def _split_by_direction(incident_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        incident_labels.where("arrives")
        .drop("arrives")
        .withColumnRenamed("label", "first"),
        incident_labels.where("NOT arrives")
        .drop("arrives")
        .withColumnRenamed("label", "second"),
    )
