"""A two-level index from URLs to the locations of their WARC records.

Each capture is one CDXJ line: a reversed-host URL key followed by JSON. The lines are sorted into shards of compressed
blocks. Each shard ends with a sparse directory of the first and last key of each block. A lookup binary-searches the
directory, then reads and binary-searches only the candidate blocks. All URLs of a host or domain form one key range.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, struct, to_json

from statefold.llm.arrays import to_list
from statefold.llm.documents import partitions_for_input, clean_text
from statefold.llm.shared_files import GzipMemberReader, GzipMemberWriter, folder_uri
from statefold.llm.tasks import (
    batch_rows,
    map_partitions,
    iter_rows,
    with_computed_columns,
)
from statefold.llm.warc import LOCATION_TYPE, target_uri
from statefold.plans.checkpoints import store

_URL = re.compile(
    r"""(?:[a-z][a-z0-9+.-]*://)? (?:[^/?#@]*@)? (?:www\d*\.)?
        (?P<host>[^/?#]*?) (?::(?P<port>\d+))? (?P<path>/[^?#]*)? (?:\?(?P<query>[^#]*))? (?:\#.*)?""",
    re.IGNORECASE | re.VERBOSE,
)


def url_key(url: str) -> str:
    """Return the ASCII SURT key: ``https://www.Blog.example.com/a?y=1&x=2#top`` gives ``com,example,blog)/a?x=2&y=1``."""
    host, port, path, query = _URL.fullmatch(target_uri(url)).groups()
    host = ",".join(reversed(host.lower().split("."))) + (
        "" if port in (None, "80", "443") else f":{port}"
    )
    return f"{host}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def write_index(captures: DataFrame, folder: str, block_lines: int = 256) -> None:
    """Write an index of the ``write_archives`` output to ``folder/index``.

    The ``folder/shards`` table is the shard manifest, and writing it commits the index. Fails if it already exists.
    """
    uri = folder_uri(captures.sparkSession, f"{folder}/index")

    def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            all_rows, directory = chain([first_row], rows), []
            with GzipMemberWriter(uri, ".cdxj.gz") as writer:
                while block := list(islice(all_rows, block_lines)):
                    text = "".join(f"{row['key']} {row['fields']}\n" for row in block)
                    directory.append(
                        (block[0]["key"], block[-1]["key"], writer.write(text.encode()))
                    )
                location = writer.write(json.dumps(directory).encode())
            yield {
                "first_key": directory[0][0],
                "last_key": directory[-1][1],
                "directory": location,
            }

    # Checkpoint the lines, because range partitioning scans them an extra time to sample the shard boundaries.
    lines = store(
        _with_url_keys(captures, "uri").select(
            "key", to_json(struct(*captures.columns)).alias("fields")
        )
    )
    partitioned = lines.frame.repartitionByRange(
        partitions_for_input(lines.frame), "key", "fields"
    )
    schema = f"first_key string, last_key string, directory {LOCATION_TYPE}"
    manifest = map_partitions(
        partitioned.sortWithinPartitions("key"),
        lambda batches: batch_rows(write_shard(iter_rows(batches))),
        schema,
    )
    manifest.repartition(1).write.parquet(f"{folder}/shards")
    lines.discard()


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return each capture whose key matches a ``url``, once. Null URLs count as empty; other columns are ignored."""
    keys = _with_url_keys(urls.select("url"), "url").select("key").distinct()
    return _find_ranges(keys.selectExpr("key AS low", "key || '!' AS high"), folder)


def find_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Return the distinct captures of each ``domain`` and its subdomains."""
    hosts = (
        _with_url_keys(domains.select("domain"), "domain")
        .selectExpr("substring_index(key, ')', 1) AS host")
        .distinct()
    )
    # The delimiters that can follow the domain in a key, introducing a path, a subdomain or a port.
    prefixes = hosts.selectExpr("host", "explode(array(')', ',', ':')) AS mark")
    ranges = prefixes.selectExpr(
        "host || mark AS low", "host || char(ascii(mark) + 1) AS high"
    )
    return _find_ranges(ranges, folder).distinct()


def _find_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures with ``low <= key < high``. Wide ranges are distributed across tasks by block."""
    spark = ranges.sparkSession
    uri = folder_uri(spark, f"{folder}/index")
    # Small enough to collect: one row per task that wrote the index.
    manifest = spark.read.parquet(f"{folder}/shards").collect()
    shards = sorted(
        (first_key, last_key, tuple(location))
        for first_key, last_key, location in manifest
    )

    def find_blocks(
        requests: Iterator[dict], read_directory: Callable
    ) -> Iterator[dict]:
        for request in requests:
            for location in _find_overlapping_entries(shards, **request):
                yield from (
                    request | {"block": block}
                    for block in _find_overlapping_entries(
                        read_directory(*location), **request
                    )
                )

    def find_captures(requests: Iterator[dict], read_lines: Callable) -> Iterator[dict]:
        for request in requests:
            lines = read_lines(*request["block"].values())
            matching_lines = lines[
                bisect_left(lines, request["low"]) : bisect_left(lines, request["high"])
            ]
            yield from ({"fields": line.partition(" ")[2]} for line in matching_lines)

    def run_search(
        requests: DataFrame,
        search: Callable,
        parse: Callable[[bytes], list],
        schema: str,
    ) -> DataFrame:
        def search_partition(batches: Iterator[pa.RecordBatch]):
            with GzipMemberReader(uri) as reader:
                yield from batch_rows(
                    search(
                        iter_rows(batches),
                        lru_cache(4)(lambda *location: parse(reader.read(*location))),
                    )
                )

        return map_partitions(requests, search_partition, schema)

    by_key = ranges.repartitionByRange("low").sortWithinPartitions("low")
    candidate_blocks = run_search(
        by_key,
        find_blocks,
        json.loads,
        f"low string, high string, block {LOCATION_TYPE}",
    )
    by_block = candidate_blocks.repartition(
        partitions_for_input(ranges), "block"
    ).sortWithinPartitions("block")
    matches = run_search(
        by_block,
        find_captures,
        lambda block: block.decode().splitlines(),
        "fields string",
    )
    capture = from_json(
        "fields",
        f"page_id long, uri string, place {LOCATION_TYPE}, original {LOCATION_TYPE}",
    )
    return matches.select(capture.alias("capture")).select("capture.*")


def _find_overlapping_entries(
    directory: Sequence[Sequence], low: str, high: str
) -> Iterator[tuple]:
    """Return the locations of the ``(first_key, last_key, location)`` entries that overlap ``[low, high)``."""
    start = bisect_left(directory, low, key=itemgetter(1))
    end = bisect_left(directory, high, key=itemgetter(0))
    return (tuple(location) for _, _, location in directory[start:end])


def _with_url_keys(df: DataFrame, column: str) -> DataFrame:
    return with_computed_columns(
        df,
        clean_text(column),
        lambda urls: {"key": list(map(url_key, to_list(urls)))},
        "key string",
    )
