"""Apply a stream of change events to a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from statefold.jobs.edge_store import EdgeStore
from statefold.model import Lts
from statefold.streaming.batches import start_foreach_batch


class EdgeChangeApplier:
    """Merges change events into ``store``, handling late, duplicate and out-of-order events.

    The store is initialized with the edges of ``lts``. It records the latest change for each edge, so the
    query is stateless and needs no watermark.
    """

    def __init__(self, lts: Lts, folder: str):
        self._lts, self._folder = lts, folder
        self.store = EdgeStore(lts.spark, folder)

    def start(
        self, changes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.store.create(self._lts)
        return start_foreach_batch(
            changes_df, self._folder, self._write, trigger_interval
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df, self._lts.states, version=batch_id + 1)
