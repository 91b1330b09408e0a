"""Tests that a stored system is refined using its existing partition layout."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from statefold import minimize, open_system
from statefold.jobs.tables import store_system
from statefold.sources.sinks import REPLACE, OutputFolder
from tests.support.samples import make_lts

STATES = range(300)
UNIFORM_EDGES = [
    (src, f"action {n}", (7 * src + 30 * n) % 290)
    for src in range(280)
    for n in range(src % 5 + 8)
]
SKEWED_EDGES = UNIFORM_EDGES + [
    (src, f"abort {n}", 299) for src in range(280) for n in range(5)
]


def store_validated_lts(lts, output):
    return store_system(lts.rows, lts.states, output)


def test_derived_system_does_not_use_stored_layout(spark, tmp_path):
    store_validated_lts(
        make_lts(spark, range(3), [(0, "a", 2), (1, "b", 2)]),
        OutputFolder(str(tmp_path)),
    )
    lts = open_system(spark.newSession(), str(tmp_path))
    relabeled_lts = lts.with_rows(lts.rows.withColumn("label", lit("tau")))
    assert [minimize(system).sizes().first() for system in (lts, relabeled_lts)] == [
        (3, 2),
        (2, 1),
    ]


def test_overwrite_requires_replace_mode_and_stale_layout_is_rejected(spark, tmp_path):
    system_dir = tmp_path / "system"
    store_validated_lts(
        make_lts(spark, range(2), [(0, "a", 1)]), OutputFolder(str(system_dir))
    )
    shutil.copytree(
        system_dir, tmp_path / "interrupted", ignore=shutil.ignore_patterns("edges")
    )
    with pytest.raises(AnalysisException):
        store_validated_lts(
            make_lts(spark, range(2), [(1, "b", 1)]), OutputFolder(str(system_dir))
        )
    assert open_system(spark, str(system_dir)).edges.collect() == [(0, "a", 1)]

    store_validated_lts(
        make_lts(spark, range(2), []), OutputFolder(str(system_dir), REPLACE)
    )
    assert minimize(open_system(spark, str(system_dir))).sizes().first() == (1, 0)
    shutil.copytree(system_dir / "edges", tmp_path / "interrupted/edges")
    with pytest.raises(ValueError, match="other edges"):
        open_system(spark, str(tmp_path / "interrupted"))
