"""Streaming jobs over the transitions of a state space that is still being explored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from statefold.functions.digests import digest, set_digest
from statefold.plans.checkpoints import materialize
from statefold.plans.placement import PartitionedTable
from statefold.sources.tables import from_tables
from statefold.sources.versioned import AppendTable, UpsertTable
from statefold.streaming.batches import start_foreach_batch


class DeadlockTracker:
    """Tracks discovered states that have no outgoing transitions yet.

    Duplicate and new rows can both arrive arbitrarily late, so there is no watermark: the state store keeps
    a digest per distinct edge and two counters per state. Each batch upserts only the states it updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._states = UpsertTable(
            AppendTable(
                spark,
                f"{folder}/states",
                "state bigint, n_incoming bigint, n_outgoing bigint",
            ),
            ("state",),
        )

    def start(
        self, transitions_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        degrees_df = (
            transitions_df.dropna(subset=["src", "label", "dst"])
            .select("src", digest("label").alias("label"), "dst")
            .dropDuplicates()
            .selectExpr("stack(2, dst, true, src, false) AS (state, enters)")
            .groupBy("state")
            .agg(
                count_if("enters").alias("n_incoming"),
                count_if(~col("enters")).alias("n_outgoing"),
            )
        )
        return start_foreach_batch(
            degrees_df,
            self._folder,
            self._write,
            trigger_interval,
            output_mode="update",
        )

    def deadlocks(self) -> DataFrame:
        """Return ``state, n_incoming`` for each deadlocked state as of the last committed batch."""
        return self._states.read().where("n_outgoing = 0").select("state", "n_incoming")

    def _write(self, batch_df: DataFrame, version: int) -> None:
        self._states.upsert(version, batch_df)


class EnabledLabelTracker:
    """Tracks the set of enabled labels for each of ``states``, which is the first round of classification.

    The state store holds every state-label pair seen, so the cost of a batch does not grow with the stream's history.

    Args:
        n_salts: Number of salt buckets. Spark cannot split a hot key within a stateful stream, so the states are
            replicated and partitioned once up front, spreading the edges of one state over this many tasks.

    Attributes:
        offers: One ``state, label`` row per enabled label. Label sets only grow, so each batch appends the new pairs.
    """

    def __init__(self, states: DataFrame, folder: str, n_salts: int = 8):
        self._states = states
        self._folder = folder
        self._lanes = n_salts
        self.offers = AppendTable(
            states.sparkSession, f"{folder}/offers", "state bigint, label string"
        )

    def start(
        self, transitions_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        enabled_labels_df = self.usable(transitions_df).selectExpr(
            "src AS state", "label"
        )
        return start_foreach_batch(
            enabled_labels_df.dropDuplicates(),
            self._folder,
            self._write,
            trigger_interval,
        )

    def usable(self, transitions_df: DataFrame) -> DataFrame:
        """Return the transitions that contain no nulls and whose ``src`` and ``dst`` are both known states."""
        join_keys = ["state", "copy"]
        salt = explode(lit(list(range(self._lanes)))).alias("copy")
        salted_states = materialize(self._states.select("state", salt), bulk=True)
        lookup_table = PartitionedTable(salted_states, join_keys, unique=True)
        salted_states.discard()
        edges_df = from_tables(transitions_df, self._states).rows
        edges_df = edges_df.withColumn(
            "copy", pmod(F.hash("src", "label", "dst"), lit(self._lanes))
        )
        for endpoint in ("src", "dst"):
            edges_df = lookup_table.look_up(
                edges_df.withColumn("state", col(endpoint)), "inner"
            )
        return edges_df.drop(*join_keys)

    def classes(self) -> DataFrame:
        """Return ``block, n_states, n_labels`` for states grouped by enabled label set, including the empty set."""
        label_sets_df = (
            self.offers.read()
            .groupBy("state")
            .agg(
                set_digest(digest("label")).alias("offer"), count("*").alias("n_labels")
            )
        )
        return (
            self._states.join(label_sets_df, "state", "left")
            .groupBy("offer", "n_labels")
            .agg(F.min("state").alias("block"), count("*").alias("n_states"))
            .selectExpr("block", "n_states", "coalesce(n_labels, 0) AS n_labels")
        )

    def _write(self, batch_df: DataFrame, version: int) -> None:
        self.offers.append(version, batch_df)
