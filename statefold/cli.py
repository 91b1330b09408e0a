"""Command-line interface for computing bisimulation classes of AUT files or minimising them."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from statefold.jobs.aut import bisimulate_aut, bisimulate_aut_file, reduce_to_aut
from statefold.plans.checkpoints import temporary_snapshots
from statefold.session import create_session_builder
from statefold.sources.aut import InvalidAutError
from statefold.sources.sinks import REPLACE


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.to_aut and args.source == "file":
        parser.error("--to-aut needs --source folder or --source table")

    spark = create_session_builder().getOrCreate()
    source = spark.read.parquet(args.input) if args.source == "table" else args.input
    try:
        with temporary_snapshots():
            if args.to_aut:
                reduce_to_aut(
                    spark,
                    source,
                    args.output,
                    single_file=args.single_file,
                    mode=REPLACE,
                )
            else:
                job = bisimulate_aut_file if args.source == "file" else bisimulate_aut
                job(
                    spark,
                    source,
                    args.output,
                    reduce=args.reduce,
                    single_file=args.single_file,
                )
    except InvalidAutError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="statefold",
        description="Write the groups of identically behaving states of AUT files, or reduce them.",
    )
    parser.add_argument("--input", required=True, help="the path to read")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the results; a rerun replaces them",
    )
    parser.add_argument(
        "--source",
        choices=["file", "folder", "table"],
        default="file",
        help="one AUT text, which must be valid (default); a folder or glob of AUT files; "
        "or a Parquet table of file_id, line_no, line_text",
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--reduce",
        action="store_true",
        help="write the smallest equivalent system's edges",
    )
    output_group.add_argument(
        "--to-aut",
        action="store_true",
        help="write the smallest equivalent system as valid AUT",
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="do not cut the text output into part files",
    )
    return parser
