"""Tests that explanations in a large system use per-round deltas and keep disk usage low."""

import time
from pathlib import Path
from statefold.plans.checkpoints import materialize
from tests.support.samples import frame, make_stable_block_edges
from tests.test_fixpoint import make_chain

EDGES = make_stable_block_edges() + make_chain(0, "aaab") + make_chain(10, "aaac")
PAIRS = [(0, 10), (2, 12), (4, 14), (1000, 1001), (0, 99), (None, 0)]


def test_snapshot_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 20
    assert (
        materialize(
            spark.range(1000).repartition(4, "id"), 4, bulk=True
        ).frame.rdd.count()
        == 1000
    )
    while list_shuffle_files() - existing_files:
        assert time.monotonic() < deadline
        time.sleep(0.1)
