"""Exact substring deduplication: remove every byte that belongs to a long substring occurring more than once.

The merge scans of the suffix index return the positions of matching anchors; see ``suffix_index`` for terminology.
These matches are extended to full windows in three steps, each handling what the previous one leaves unresolved:

1. If a context is duplicated, so are all its windows. Counting alone therefore resolves exact copies and the
   interior of duplicated passages.
2. Distinct contexts with the same head are compared window by window. Only their bytes are extracted from the texts.
3. A head with too many distinct contexts for one task is salted into slices that are compared separately. Windows
   that remain unresolved are then repartitioned by window hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statefold.llm.arrays import (
    bounds_from_lengths,
    buffers,
    is_duplicated,
    run_bounds,
    slices_from_bounds,
)
from statefold.llm.documents import (
    address,
    alias_columns,
    partitions_for_input,
    with_joined_columns,
)
from statefold.llm.suffix_index import SuffixIndex, text_bytes, window_hashes
from statefold.llm.tasks import (
    Columns,
    batch_rows,
    map_groups,
    map_partitions,
    iter_rows,
    with_computed_columns,
)
from statefold.plans.checkpoints import store, temporary_snapshots, union_all
from statefold.plans.joins import skew_join
from statefold.plans.sizing import choose_partition_count

_DOCUMENT_COLUMNS = ["doc_key", "text_hash"]
_CONTEXT_COLUMNS = ["head_hash", "context_hash"]
_EXTENT_COLUMNS = ["start", "windows", "size"]
# Every window of `length` bytes within the span occurs at least twice.
_SPANS_SCHEMA = "doc_key long, text_hash long, start int, end int, length int"
_ORIGIN_FIELDS = [
    ("head_hash", "<i8"),
    ("doc_key", "<i8"),
    ("text_hash", "<i8"),
    ("start", "<i4"),
]
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("length", "<i4"), *_ORIGIN_FIELDS])
_RANGES_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    max_contexts: int = 1000,
    report_length: int | None = None,
) -> DataFrame:
    """Add ``removed``, the maximal duplicate ``start, end`` byte ranges, and ``kept_bytes``, the remaining UTF-8 text.

    Every occurrence of a duplicate is removed, including overlapping ones and those within a single text, so a
    duplicated row is emptied unless it is shorter than ``min_length``. A range may end in the middle of a character.
    Null text is treated as empty, and ids may be null or non-unique. The result does not depend on ``batches`` or
    ``max_contexts``. Each text is loaded in full by a single task and must therefore be smaller than 2 GiB.

    Args:
        report_length: Minimum length for reporting. Duplicates at least this long but shorter than ``min_length``
            are not removed, but are listed in ``repeated`` along with the removed ones.
    """
    lengths = sorted({min_length, report_length or min_length})
    index = SuffixIndex(docs.sparkSession, partitions_for_input(docs), lengths)
    batch_col = pmod(xxhash64("doc_id"), lit(batches))
    for batch_id in range(batches):
        index.add(docs.where(batch_col == batch_id))
    spans = find_repeated_spans(index.matches, docs, lengths, max_contexts)
    index.runs.close()
    return remove_spans(docs, spans, min_length)


def find_repeated_spans(
    matches: DataFrame,
    docs: DataFrame,
    lengths: Sequence[int] = (400,),
    max_contexts: int = 1000,
) -> DataFrame:
    """Return ``doc_key, text_hash, spans``: the duplicate byte ranges around an index's ``matches``. Spans may overlap.

    Given the matches of a single batch, the result covers that batch's duplicates and their earlier occurrences.
    ``docs`` are the indexed documents; they are not searched, only used to fetch the context bytes needed in step 2.
    """
    with temporary_snapshots() as snapshots:
        contexts = store(
            matches.groupBy(*_CONTEXT_COLUMNS)
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct(*_DOCUMENT_COLUMNS, *_EXTENT_COLUMNS)).alias("one"),
            )
            .select(*_CONTEXT_COLUMNS, "copies", "one.*")
        ).frame
        full_context_spans = (
            skew_join(
                matches, contexts.where("copies > 1"), _CONTEXT_COLUMNS, "left_semi"
            )
            .withColumn("length", explode(lit(list(lengths))))
            .where("length <= size")
            .withColumn(
                "end",
                expr(
                    "start + windows * (copies - 1) + least(size, windows + length - 1)"
                ),
            )
            .select(*_DOCUMENT_COLUMNS, "start", "end", "length")
        )
        n_sliced = expr(f"coalesce(sum(if(slice < 0, 0, windows)), 0) * {len(lengths)}")
        candidates = store(
            _find_candidate_contexts(contexts, max_contexts), n_sliced=n_sliced
        )
        n_partitions = partitions_for_input(docs)
        n_buckets = choose_partition_count(
            docs.sparkSession, candidates.metrics["n_sliced"]
        )
        compared = store(
            map_groups(
                _with_context_bytes(candidates.frame, docs),
                ["head_hash", "slice"],
                lambda group: _compare_contexts(group, lengths, n_buckets),
                f"spans array<struct<{_SPANS_SCHEMA}>>, lane int, open_windows binary",
                n_partitions,
            )
        ).frame
        cross_slice_spans = map_groups(
            compared.where("lane IS NOT NULL").drop("spans"),
            ["lane"],
            lambda group: _duplicate_window_spans(
                buffers(group["open_windows"].chunk(0))[1].view(_WINDOW_DTYPE)
            ),
            _SPANS_SCHEMA,
            n_buckets,
        )
        spans = union_all(
            [full_context_spans, compared.select(inline("spans")), cross_slice_spans]
        )
        spans_by_doc = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
            collect_set(struct("start", "end", "length")).alias("spans")
        )
        return snapshots.keep(store(spans_by_doc)).frame


def _find_candidate_contexts(contexts: DataFrame, max_contexts: int) -> DataFrame:
    """Return contexts that share a head with another. ``slice`` is a salt, or -1 if one task can compare them all."""
    head_counts = contexts.groupBy("head_hash").count().where("count > 1")
    n_slices = ceil(col("count") / max_contexts)
    salt = when(n_slices > 1, pmod("context_hash", n_slices)).otherwise(-1)
    return skew_join(contexts, head_counts, ["head_hash"]).withColumn("slice", salt)


def _with_context_bytes(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Extract the bytes of each candidate context from its document."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        def iter_contexts() -> Iterator[dict]:
            for row in iter_rows(batches):
                text = row.pop("bytes")
                for extent in row.pop("wanted"):
                    yield row | extent | {
                        "context": text[
                            extent["start"] : extent["start"] + extent["size"]
                        ]
                    }

        return batch_rows(iter_contexts())

    extents = collect_list(struct("head_hash", "slice", *_EXTENT_COLUMNS)).alias(
        "wanted"
    )
    texts = docs.select(*alias_columns(address()), text_bytes().alias("bytes"))
    joined = texts.join(
        candidates.groupBy(*_DOCUMENT_COLUMNS).agg(extents), _DOCUMENT_COLUMNS
    ).dropDuplicates(_DOCUMENT_COLUMNS)
    schema = "doc_key long, text_hash long, head_hash long, slice long, start int, windows int, context binary"
    return map_partitions(joined, extract_contexts, schema)


def _compare_contexts(
    candidates: pa.Table, lengths: Sequence[int], n_buckets: int
) -> Columns:
    """Find duplicate windows among ``candidates``.

    Returns one row with the duplicate spans, plus one row per hash bucket (``lane``) with the distinct windows of
    sliced contexts, which still have to be compared across slices.
    """
    windows, row_indices = map(
        np.concatenate,
        zip(*(_extract_windows(candidates, length) for length in lengths), strict=True),
    )
    spans = pa.table(_duplicate_window_spans(windows)).to_pylist()

    sliced_windows = windows[(candidates["slice"].to_numpy() >= 0)[row_indices]]
    sliced_windows = sliced_windows[
        np.unique(sliced_windows["hash"], return_index=True)[1]
    ]
    # Buckets are hash ranges and the windows are now sorted by hash, so each bucket is contiguous.
    bucket_ids = (sliced_windows["hash"] >> np.uint64(32)) * np.uint64(
        n_buckets
    ) >> np.uint64(32)
    buckets = list(slices_from_bounds(run_bounds(bucket_ids)))
    return {
        "spans": [spans, *[None] * len(buckets)],
        "lane": [None, *(int(bucket_ids[bucket.start]) for bucket in buckets)],
        "open_windows": [
            None,
            *(sliced_windows[bucket].tobytes() for bucket in buckets),
        ],
    }


def _extract_windows(
    candidates: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of ``length`` bytes that fit within the contexts, and the source row index of each."""
    offsets, data = buffers(candidates["context"].chunk(0))
    counts = np.clip(np.diff(offsets) - length + 1, 0, candidates["windows"].to_numpy())
    row_indices = np.repeat(np.arange(len(counts)), counts)
    window_offsets = (
        np.arange(len(row_indices)) - bounds_from_lengths(counts)[row_indices]
    )
    windows = np.empty(len(row_indices), _WINDOW_DTYPE)
    if len(row_indices):
        windows["hash"], windows["length"] = (
            window_hashes(data, length)[offsets[row_indices] + window_offsets],
            length,
        )
        for name, _ in _ORIGIN_FIELDS:
            windows[name] = candidates[name].to_numpy()[row_indices]
        windows["start"] += window_offsets
    return windows, row_indices


def _duplicate_window_spans(windows: np.ndarray) -> Columns:
    """Return the spans covered by duplicate windows, merging consecutive windows into one span."""
    windows = windows[is_duplicated(windows["hash"], windows["head_hash"])]
    group_keys = (windows[name] for name in (*_DOCUMENT_COLUMNS, "length"))
    bounds = run_bounds(*group_keys, windows["start"] - np.arange(len(windows)))
    spans = {
        name: windows[name][bounds[:-1]]
        for name in (*_DOCUMENT_COLUMNS, "start", "length")
    }
    return spans | {"end": windows["start"][bounds[1:] - 1] + spans["length"]}


def remove_spans(
    docs: DataFrame, spans_by_doc: DataFrame, min_length: int = 400
) -> DataFrame:
    """Add the output columns of ``remove_repeats``, given the result of ``find_repeated_spans``."""

    def clean_batch(rows: pa.Array) -> Columns:
        repeated = [[]] * len(rows)
        removed = [[]] * len(rows)
        kept_bytes = [None] * len(rows)
        for row in np.flatnonzero(rows.field("spans").is_valid()).tolist():
            text, spans = (
                rows.field("bytes")[row].as_py(),
                rows.field("spans")[row].values,
            )
            starts, ends, lengths = (field.to_numpy() for field in spans.flatten())
            is_long = lengths >= min_length
            repeated[row], removed[row] = _merge_intervals(
                starts, ends
            ), _merge_intervals(starts[is_long], ends[is_long])
            bounds = [0, *chain(*removed[row]), len(text)]
            kept_bytes[row] = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
        return {"repeated": repeated, "removed": removed, "kept_bytes": kept_bytes}

    docs_with_spans = with_joined_columns(
        docs, address(), spans_by_doc, lambda _: {"removed": sort_array("spans")}
    )
    # Texts without duplicates stay in the JVM instead of being serialized to Python.
    input_col = struct(
        when(isnotnull("removed"), text_bytes()).alias("bytes"),
        col("removed").alias("spans"),
    )
    cleaned = with_computed_columns(
        docs_with_spans,
        input_col,
        clean_batch,
        f"repeated {_RANGES_TYPE}, removed {_RANGES_TYPE}, kept_bytes binary",
    )
    return cleaned.withColumn("kept_bytes", coalesce("kept_bytes", text_bytes()))


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. ``starts`` must be sorted in ascending order."""
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[is_group_start].tolist(),
            max_ends[np.roll(is_group_start, -1)].tolist(),
            strict=True,
        )
    )
