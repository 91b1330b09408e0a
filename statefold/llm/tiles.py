"""Tile the all-pairs comparison within a group so that no task holds more than two slices of the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

TILE_COLUMNS = ["low_slice", "high_slice"]


def replicate_to_tiles(
    df: DataFrame, slice_id: Column, n_partner_slices: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``slice`` with each of the first ``n_partner_slices`` slices.

    A tile is keyed by ``TILE_COLUMNS``. If the two values are equal, callers should compare all rows in the tile with
    each other; otherwise they should compare the rows of one slice against those of the other.
    """
    return (
        df.where(n_partner_slices > 0)
        .withColumn("slice", slice_id.cast("long"))
        .withColumn(
            "partner",
            explode(sequence(lit(0).cast("long"), n_partner_slices.cast("long") - 1)),
        )
        .withColumns(
            {
                "low_slice": least("slice", "partner"),
                "high_slice": greatest("slice", "partner"),
            }
        )
        .drop("partner")
    )
