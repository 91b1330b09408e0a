"""Helper for starting streaming queries that write micro-batches to versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from statefold.plans.checkpoints import (
    materialize,
    rebind_to_session,
    temporary_snapshots,
)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    The query runs every ``trigger_interval`` or, without one, processes the available input and stops.
    After a failure, Spark replays the last batch with the same batch ID. ``write_batch`` uses that ID
    as the table version, so no data is lost or duplicated.

    Each batch is materialized once and rebound to the stream's original session, because the query's
    cloned session may have adaptive query execution, and therefore skew handling, disabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_snapshots():
            write_batch(
                rebind_to_session(
                    stream_df.sparkSession, materialize(batch_df, bulk=True).frame
                ),
                batch_id,
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
