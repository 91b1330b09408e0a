"""Tests that large text files and long lines are read and written in parallel."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from statefold import bisimulate_aut, bisimulate_aut_file, reduce_to_aut
from statefold.jobs.tables import store_block_members
from statefold.plans.folders import resolve_hadoop_path
from statefold.sources import text
from statefold.sources.sinks import REPLACE, OutputFolder
from statefold.sources.text import FilePart, TextFolderWriter, concatenate_files
from tests.support.samples import make_aut_lines, frame, number_lines
from tests.support.sessions import (
    list_part_files,
    get_query_plan,
    override_rows_per_task,
    read_text_folder,
)


def make_star_aut_lines(n_states):
    return make_aut_lines(n_states, [(state, "a", 0) for state in range(1, n_states)])


def format_state_list(states):
    return ", ".join(map(str, states))


def encode_lines(lines):
    return "".join(f"{line}\n" for line in lines).encode()


def list_file_names(folder):
    """Return the sorted file names, truncated to 8 characters, excluding hidden checksum files."""
    return sorted(
        path.name[:8]
        for path in Path(folder).iterdir()
        if not path.name.startswith(".")
    )


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write_text = DataFrameWriter.text

    def record_plan(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write_text(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", record_plan)
    return plans


@pytest.mark.parametrize("single_file", [False, True])
def test_oversized_blocks_are_written_as_complete_lines(
    spark, tmp_path, monkeypatch, written_plans, single_file
):
    monkeypatch.setattr("statefold.plans.ordering.MAX_VALUE_BYTES", 200)
    blocks_df = spark.range(560).selectExpr(
        "id DIV 500 AS file_id", "id AS state", "if(id < 557, id % 2, id) AS block"
    )
    output = OutputFolder(str(tmp_path / "a b%[1]"), single_file=single_file)
    with override_rows_per_task(spark, 20):
        members_df = store_block_members(blocks_df, output, ("file_id",))
    expected_lines = [f"0\t{format_state_list(range(n, 500, 2))}" for n in (0, 1)] + [
        f"1\t{format_state_list(range(n, 557, 2))}" for n in (500, 501)
    ]
    folder = Path(output.path, "blocks")
    assert sorted(read_text_folder(folder)) == sorted(
        [*expected_lines, "1\t557", "1\t558", "1\t559"]
    )
    assert (
        list_file_names(folder) == ["_SUCCESS", "part-joi"]
    ) == single_file and "_staging" not in list_file_names(folder)
    assert not any(
        "SinglePartition" in plan or "collect_list" in plan for plan in written_plans
    )

    assert sorted(n for (n,) in members_df.select("n_states").collect()) == [
        1,
        1,
        1,
        28,
        29,
        250,
        250,
    ]
    with pytest.raises(Exception, match="does not fit one text value"):
        members_df.collect()


@pytest.mark.parametrize("job", [bisimulate_aut, bisimulate_aut_file])
def test_default_job_writes_block_exceeding_max_value_size(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("statefold.plans.ordering.MAX_VALUE_BYTES", 1500)
    (tmp_path / "star.aut").write_bytes(encode_lines(make_star_aut_lines(700)))
    with override_rows_per_task(spark, 250):
        job(spark, str(tmp_path / "star.aut"), str(tmp_path / "out"))
    lines = [
        line.removeprefix("0\t") for line in read_text_folder(tmp_path / "out/blocks")
    ]
    assert sorted(lines) == ["-1, 0", format_state_list(range(1, 700))]


def test_writes_one_file_per_system_regardless_of_size(spark, tmp_path):
    large_aut_lines = make_aut_lines(2, [(0, f"action {n}", 1) for n in range(150)])
    library_df = frame(
        spark, number_lines([large_aut_lines, make_star_aut_lines(3)]), "aut_lines"
    )
    with override_rows_per_task(spark, 40):
        reduce_to_aut(spark, library_df, str(tmp_path), single_file=True)
    for file_id, expected in enumerate(
        [large_aut_lines, make_aut_lines(2, [(1, "a", 0)])]
    ):
        folder = tmp_path / f"aut/file_id={file_id}"
        assert (
            len(list_part_files(folder)) == 1
            and read_text_folder(folder)[0] == expected[0]
        )
        assert sorted(read_text_folder(folder)) == sorted(expected)


def test_single_file_is_overwritten_only_in_replace_mode(spark, tmp_path):
    def write_edges(edges, **options):
        OutputFolder(str(tmp_path), single_file=True, **options).write_reduced(
            frame(spark, edges, "transitions")
        )

    write_edges([(0, "a", 1)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_edges([(0, "b", 1)])
    assert read_text_folder(tmp_path / "reduced") == ["(0,a,1)"]
    write_edges([], mode=REPLACE)
    assert (
        list_file_names(tmp_path / "reduced") == ["_SUCCESS", "part-joi"]
        and read_text_folder(tmp_path / "reduced") == []
    )


def test_interrupted_write_leaves_no_output_or_success_marker(spark, tmp_path):
    with pytest.raises(InterruptedError), TextFolderWriter(
        spark, str(tmp_path), REPLACE
    ) as writer:
        writer.claim()
        writer.stage(spark.range(9).selectExpr("string(id)"))
        raise InterruptedError
    assert list_file_names(tmp_path) == []


@pytest.mark.parametrize("way", ["_relink", "_copy_to_offsets", "_stream"])
def test_each_concatenation_strategy_preserves_order(spark, tmp_path, monkeypatch, way):
    contents = [random.Random(n).randbytes(n * 700_000 + 1) for n in range(4)]
    parts = []
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(content)
        parts.append(
            FilePart(
                resolve_hadoop_path(spark, str(tmp_path / str(index)))[1], len(content)
            )
        )
    fs, target_path = resolve_hadoop_path(spark, str(tmp_path / "joined"))
    for other_strategy in {"_relink", "_copy_to_offsets", "_stream"} - {way}:
        monkeypatch.delattr(text, other_strategy)
    if way == "_stream":
        text._stream(spark, fs, parts, target_path)
    else:
        # The raw local file system (no checksums) supports the same concat call as HDFS.
        concatenate_files(
            spark, fs.getRawFileSystem() if way == "_relink" else fs, parts, target_path
        )
    assert (tmp_path / "joined").read_bytes() == b"".join(contents)


@pytest.fixture
def scattered():
    rng = random.Random(1)
    return [
        (rng.randrange(5000), f"action {rng.randrange(50)}", rng.randrange(5000))
        for _ in range(20_000)
    ]
