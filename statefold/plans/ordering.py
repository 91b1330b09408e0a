"""Row numbering, running aggregates and ordered lists that avoid sorting a large table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from statefold.functions.digests import set_digest, xor_digests
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.plans.packing import GroupSizeSplit
from statefold.plans.sizing import get_rows_per_task

# monotonically_increasing_id stores the row's position within its partition in the low 33 bits.
_POSITION_BITS = 33

# Spark's size limit for a single value, minus headroom for the rest of the row.
MAX_VALUE_BYTES = 2**31 - 2**20
_LIST_TOO_LONG_MESSAGE = (
    "This list does not fit one text value; keep one row per item instead: "
)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the zero-based row number by ``order_by``, restarting for each ``within`` group.

    Rows are range-partitioned, so a large group is spread across many tasks. Only one count per partition
    is collected to the driver, to compute the partition offsets.
    """
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    ).frame
    partition_id = shiftright(output_column, _POSITION_BITS)
    position = col(output_column) % 2**_POSITION_BITS
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offsets_array = F.split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    numbered_df = indexed_df.withColumn(
        output_column, offsets_array[partition_id] + position
    )
    if not within:
        return numbered_df
    group_offsets_df = numbered_df.groupBy(*within).agg(
        F.min(output_column).alias("_first")
    )
    return (
        skew_join(numbered_df, group_offsets_df, within)
        .withColumn(output_column, col(output_column) - col("_first"))
        .drop("_first")
    )


def running_digest(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    item: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the cumulative set digest of ``item`` per group, including the current row.

    ``position_column`` must number each group's rows without gaps. Each window covers one chunk of positions
    and is then joined with the digest of the preceding chunks, so a large group is spread across tasks.
    """
    chunk_keys = [*keys, "_stretch"]
    items_df = df.withColumns(
        {
            output_column: item,
            "_stretch": expr(
                f"{position_column} DIV {get_rows_per_task(df.sparkSession)}"
            ),
        }
    )
    chunk_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(position_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_digests_df = (
        items_df.groupBy(*chunk_keys)
        .agg(set_digest(output_column).alias(output_column))
        .select(
            *chunk_keys,
            set_digest(output_column, over=preceding_chunks_window).alias("_carried"),
        )
        .where("_stretch > 0")
    )
    return (
        items_df.withColumn(output_column, set_digest(output_column, over=chunk_window))
        .join(prefix_digests_df, chunk_keys, "left")
        .withColumn(
            output_column,
            when(col("_stretch") > 0, xor_digests(output_column, "_carried")).otherwise(
                col(output_column)
            ),
        )
        .drop("_stretch", "_carried")
    )


@dataclass(frozen=True)
class OrderedLists:
    """Each group's items as a sorted, delimited string. Groups too large for one task are processed in chunks.

    Attributes:
        whole: ``keys..., n_items, items`` for the groups that fit in one task.
        pieces: One row per chunk of the remaining groups, or None if there are none. Has the same columns plus
            ``piece`` (the zero-based chunk index), ``is_last`` and ``n_bytes`` (the size of the full list).
    """

    keys: tuple[str, ...]
    separator: str
    whole: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        item: Column,
        separator: str,
    ) -> OrderedLists:
        """Group by ``keys`` and concatenate the ``item`` values with ``separator``, sorted by ``order_by``."""
        keys = tuple(keys)
        rows_per_task = get_rows_per_task(df.sparkSession)
        entries = materialize(
            df.select(*keys, *order_by, item.cast("string").alias("items")), bulk=True
        )
        items_df = entries.frame.withColumn("n_items", lit(1))
        split = (
            GroupSizeSplit.of(items_df, keys) if entries.rows > rows_per_task else None
        )
        if split is None or split.large_groups is None:
            return cls(
                keys,
                separator,
                _concat_sorted_items(items_df, keys, order_by, separator),
            )
        ranked_df = number_rows(split.large(items_df), order_by, "_rank", within=keys)
        ranked_df = ranked_df.withColumn("piece", expr(f"_rank DIV {rows_per_task}"))
        chunks_df = materialize(
            _concat_sorted_items(ranked_df, [*keys, "piece"], ["_rank"], separator),
            bulk=True,
        ).frame
        n_bytes = F.sum(octet_length("items") + len(separator.encode())).alias(
            "n_bytes"
        )
        totals_df = materialize(
            chunks_df.groupBy(*keys).agg(n_bytes, F.max("piece").alias("last"))
        ).frame
        chunks_df = (
            skew_join(chunks_df, totals_df, keys)
            .withColumn("is_last", expr("piece = last"))
            .drop("last")
        )
        return cls(
            keys,
            separator,
            _concat_sorted_items(split.small(items_df), keys, order_by, separator),
            chunks_df,
        )

    def materialized(self) -> OrderedLists:
        """Return a materialized copy, for callers that read the lists repeatedly."""
        return replace(self, whole=materialize(self.whole, bulk=True).frame)

    @property
    def in_pieces(self) -> DataFrame:
        """``keys..., piece, n_items, items`` with one row per chunk, for all groups. Each chunk fits in one task."""
        whole_df = self.whole.selectExpr(*self.keys, "0L AS piece", "n_items", "items")
        return (
            whole_df
            if self.pieces is None
            else whole_df.union(self.pieces.select(*whole_df.columns))
        )

    @property
    def in_rows(self) -> DataFrame:
        """``keys..., n_items, items`` with one row per group.

        Chunks are concatenated only if ``items`` is read, which fails if a list exceeds ``MAX_VALUE_BYTES``.
        """
        if self.pieces is None:
            return self.whole
        size_error = raise_error(
            concat(lit(_LIST_TOO_LONG_MESSAGE), to_json(struct(*self.keys)))
        )
        items = when(col("n_bytes") > MAX_VALUE_BYTES, size_error).otherwise(
            col("items")
        )
        return self.whole.union(
            _concat_sorted_items(
                self.pieces.withColumn("items", items),
                self.keys,
                ["piece"],
                self.separator,
            )
        )


def ordered_list(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item: Column,
    separator: str,
) -> DataFrame:
    """Return ``OrderedLists.in_rows``, failing fast with a ValueError that names the group if a list is too long."""
    lists = OrderedLists.of(df, keys, order_by, item, separator)
    if lists.pieces is not None:
        if (
            oversized_group := lists.pieces.where(col("n_bytes") > MAX_VALUE_BYTES)
            .select(*keys, "n_bytes")
            .first()
        ):
            raise ValueError(f"{_LIST_TOO_LONG_MESSAGE}{oversized_group.asDict()}")
    return lists.in_rows


def _concat_sorted_items(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], separator: str
) -> DataFrame:
    sorted_items = sort_array(collect_list(struct(*order_by, "items")))["items"]
    return df.groupBy(*keys).agg(
        F.sum("n_items").alias("n_items"),
        array_join(sorted_items, separator).alias("items"),
    )
