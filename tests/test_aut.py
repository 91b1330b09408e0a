"""Tests for AUT parsing, reading, writing and jobs. All input is synthetic, and some is deliberately corrupted."""

import random

import pytest

from statefold import (
    InvalidAutError,
    bisimulate_aut,
    bisimulate_aut_file,
    read_aut,
    reduce_to_aut,
)
from statefold.cli import main
from statefold.jobs.aut import load_aut
from statefold.queries.inputs import system, table
from statefold.sources.aut import parse_lines
from tests.support import plain
from tests.support.samples import make_aut_lines, frame, number_lines
from tests.support.sessions import (
    assert_generated_states_not_broadcast,
    inspect_snapshots,
    list_part_files,
    override_rows_per_task,
    read_text_folder,
)

DIAMOND = [
    "des (0,4,4)",
    '(0,"a",1)',
    '(0,"a",2)',
    '(1,"destroy",3)',
    '(2,"destroy",3)',
]
LINES = [
    "des (0, 7, 4)",
    "des(0,0,9223372036854775807)",
    '(0, "send(1,2)", 2)',
    "( 1 , i , 3 )",
    '(1,"",3)',
    '(1,"a,",3)',
    '(1,"f("x","y")",3)',
    '(000000000000000000000007," \U0001f600 ",9223372036854775807)',
    " ",
]


def write_file(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_parser_matches_reference_on_corrupted_lines(spark):
    rng = random.Random(5)
    noise = ["", *'",() \t\x0b\f\xa0\u0085\u2028\u0663-+9d']

    def corrupt_line(line):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(noise) + line[pos + rng.randint(0, 1) :]
        return line

    lines = [corrupt_line(line) for line in LINES for _ in range(1500)]
    for row in parse_lines(frame(spark, number_lines([lines]), "aut_lines")).collect():
        kind, fields = plain.parse_line(row.line_text)
        edge, header = (
            fields if kind == target_kind else (None,) * 3
            for target_kind in ("edge", "header")
        )
        assert row[3:] == (kind, *edge, *header), row.line_text


def test_long_padding_is_rejected_quickly(spark):
    lines = ["(0," + " " * 200_000 + "x", '(0,"' + '" ' * 100_000]
    parsed_df = parse_lines(frame(spark, number_lines([lines]), "aut_lines"))
    assert {row.kind for row in parsed_df.collect()} == {"malformed"}


def test_reduce_does_not_enumerate_isolated_states(spark, tmp_path):
    large_id = 2**62
    lines = make_aut_lines(
        2**63 - 1, [(0, "a", 1), (1, "a", 0), (large_id, "b", 5)], initial=large_id + 1
    )
    result = reduce_to_aut(
        spark, frame(spark, number_lines([lines]), "aut_lines"), str(tmp_path)
    )
    assert {row.line_text for row in result.collect()} == {
        "des (1,2,3)",
        '(0,"a",0)',
        '(2,"b",1)',
    }


@pytest.mark.parametrize("reduce", [False, True])
@pytest.mark.parametrize("job", [bisimulate_aut, bisimulate_aut_file])
def test_large_file_is_not_broadcast_or_stored_as_raw_text(
    spark, tmp_path, job, reduce
):
    def check_snapshot(plan, snapshot):
        assert_generated_states_not_broadcast(plan)
        assert "line_text" not in snapshot.frame.columns

    path = write_file(
        tmp_path / "star.aut",
        make_aut_lines(300, [(state, "a", 0) for state in range(1, 300)]),
    )
    with override_rows_per_task(spark, 200), inspect_snapshots(check_snapshot):
        job(spark, path, str(tmp_path / "out"), reduce=reduce)
    expected = (
        ["(0,dead,0)", "(1,a,0)"]
        if reduce
        else ["-1, 0", ", ".join(map(str, range(1, 300)))]
    )
    lines = read_text_folder(tmp_path / "out" / ("reduced" if reduce else "blocks"))
    assert sorted(line.removeprefix("0\t") for line in lines) == expected


def test_library_job_tracks_source_files_and_overwrites_output_on_rerun(
    spark, tmp_path
):
    write_file(tmp_path / "in/a.aut", DIAMOND[1:])
    write_file(tmp_path / "in/b +%41.aut", DIAMOND)
    write_file(tmp_path / "in/_hidden.aut", DIAMOND)
    write_file(tmp_path / "in/c.aut", [])
    output_dir = tmp_path / "out"
    write_file(output_dir / "notes.txt", ["not ours"])
    bisimulate_aut(spark, str(tmp_path / "in"), str(output_dir))
    assert sorted(read_text_folder(output_dir / "blocks")) == [
        "1\t-1, 3",
        "1\t0",
        "1\t1, 2",
    ]
    assert dict(spark.read.parquet(str(output_dir / "rejected")).collect()) == {
        0: "bad_header",
        2: "empty",
    }
    assert dict(spark.read.parquet(str(output_dir / "files")).collect())[1].endswith(
        "/b +%41.aut"
    )
    assert [
        row.file_name[-11:]
        for row in spark.read.parquet(str(output_dir / "skipped")).collect()
    ] == ["_hidden.aut"]

    bisimulate_aut(
        spark,
        frame(spark, number_lines([["des (0,1,1)", "(0,a,0)"]]), "aut_lines"),
        str(output_dir),
    )
    assert sorted(read_text_folder(output_dir / "blocks")) == ["0\t-1", "0\t0"]
    assert (
        spark.read.parquet(str(output_dir / "rejected")).isEmpty()
        and (output_dir / "notes.txt").exists()
    )


def test_cli_reduces_single_file_to_one_part_file(spark, tmp_path):
    path = write_file(tmp_path / "diamond.aut", DIAMOND)
    main(
        [
            "--input",
            path,
            "--output",
            str(tmp_path / "out"),
            "--reduce",
            "--single-file",
        ]
    )
    assert len(list_part_files(tmp_path / "out/reduced")) == 1
    assert sorted(read_text_folder(tmp_path / "out/reduced")) == [
        "(0,dead,0)",
        "(1,a,2)",
        "(2,destroy,0)",
    ]


@pytest.mark.parametrize("lines", [[], [*DIAMOND, "(0,a,4)"], [*DIAMOND, "(0,"]])
def test_single_file_job_raises_on_invalid_file(spark, tmp_path, lines):
    with pytest.raises(InvalidAutError):
        bisimulate_aut_file(
            spark, write_file(tmp_path / "bad.aut", lines), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
