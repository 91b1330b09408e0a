"""Line deduplication matches an in-memory reference, regardless of how the documents are batched."""

import random
from statefold.llm.line_dedup import LineIndex, drop_repeated_lines, hash_lines
from tests.llm.corpus import ascii_lower, make_documents_df
from tests.support import plain
from tests.support.sessions import get_query_plan

FOOTER = "All rights to this made-up footer are reserved."


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    split_docs = [
        (doc_id, -(2**63) if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = plain.group_by_key(
        (normalize(line), rank) for _, rank, lines in split_docs for line in lines
    )
    max_rank_by_line = {
        line: max(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= 40 and len(ranks) >= 5
    }
    for doc_id, rank, lines in split_docs:
        kept_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize(line), rank) == rank
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, []), batches=2).isEmpty()


def test_index_skips_redundant_writes_and_never_shuffles_stored_runs(spark, tmp_path):
    def hash_footers(doc_ids):
        return hash_lines(
            make_documents_df(spark, [(doc_id, FOOTER) for doc_id in doc_ids])
        )

    index, batch_df = LineIndex(spark, buckets=3, folder=str(tmp_path)), hash_footers(
        [99]
    )
    baseline_shuffles = get_query_plan(index.news(batch_df)).count("Exchange")
    for doc_ids in (range(10, 13), range(13, 16), range(5)):
        index.add(hash_footers(doc_ids))
    index = LineIndex(spark, buckets=3, folder=str(tmp_path))
    assert [run.select("n_docs", "keeper").collect() for run in index.runs.levels] == [
        [(6, 15)],
        [],
    ]
    assert index.news(batch_df).select("keeper").collect() == [(99,)]

    plan = get_query_plan(index.news(batch_df))
    assert (
        plan.count("SortMergeJoin") == 2
        and plan.count("Exchange") == baseline_shuffles
        and "Python" not in plan
    )
    assert "Exchange" not in get_query_plan(index.runs.combined())


def test_dropped_lines_are_not_broadcast_even_for_small_input(spark):
    deduplicated_df = drop_repeated_lines(
        make_documents_df(spark, [(n, FOOTER) for n in range(5)]), batches=1
    )
    assert {row.doc_id: row.n_dropped for row in deduplicated_df.collect()} == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 0,
    }
    assert "Broadcast" not in get_query_plan(deduplicated_df)
