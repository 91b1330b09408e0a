"""Queries that generate tests for the large system and measure the transition coverage of its logged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.operators import coverage
from statefold.operators.reduction import minimize
from statefold.operators.runs import Traces
from statefold.queries.inputs import resolve_output_folder, system, table


def covering_tests(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each reachable transition of the reduced system with a covering test, and write the tests to ``suite``."""
    suite = coverage.build_covering_suite(minimize(system(spark, sf_dir)).system)
    resolve_output_folder(spark, output).write_table("suite", suite.steps)
    return suite.coverage


def run_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each transition of the reduced system, count the logged runs that possibly and that definitely covered it."""
    traces = Traces.from_log(table(spark, sf_dir, "run_steps"))
    return coverage.run_coverage(traces, minimize(system(spark, sf_dir)).system)
