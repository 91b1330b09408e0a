"""Helpers for steering and inspecting Spark in a test."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

from statefold.plans import checkpoints
from statefold.plans.sizing import ROWS_PER_TASK_SETTING


@contextmanager
def override_conf(spark, values):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_rows_per_task(spark, rows):
    """Pretend that a task holds only ``rows`` rows, so that small inputs take the paths meant for large ones."""
    return override_conf(spark, {ROWS_PER_TASK_SETTING: str(rows)})


def force_multiple_task_waves(spark, n_rows):
    """Pretend that ``n_rows`` rows take more tasks than there are cores."""
    return override_rows_per_task(
        spark, n_rows // (spark.sparkContext.defaultParallelism + 1)
    )


def get_query_plan(frame):
    with redirect_stdout(StringIO()) as printed:
        frame.explain()
    return printed.getvalue()


@contextmanager
def inspect_snapshots(inspect):
    """Call ``inspect(plan, snapshot)`` for every snapshot made inside the block, with the plan as it was executed."""
    observed = checkpoints._observed
    snapshot = checkpoints._snapshot
    frames = {}

    def remember(*arguments):
        frame, observation = observed(*arguments)
        frames[observation] = frame
        return frame, observation

    def report(saved, observation, files):
        made = snapshot(saved, observation, files)
        inspect(
            frames.pop(observation)._jdf.queryExecution().executedPlan().toString(),
            made,
        )
        return made

    with patch.multiple(checkpoints, _observed=remember, _snapshot=report):
        yield


@contextmanager
def track_full_rounds():
    """Yields a list of the saved refinement rounds that have read every edge inside the block."""
    rounds = []
    with inspect_snapshots(
        lambda _, made: "old_hi" in made.frame.columns and rounds.append(made)
    ):
        yield rounds


def assert_scalable_plan(plan, _=None):
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan


def assert_generated_states_not_broadcast(plan, _=None):
    """The planner cannot know how many states a header generates, so it must not broadcast them unmeasured."""
    above = []
    for indent, node in re.findall(r"^([ :+-]*)(.*)$", plan, re.MULTILINE):
        above = [
            *(entry for entry in above if entry[0] < len(indent)),
            (len(indent), node),
        ]
        if "Generate explode(sequence(start" in node:
            exchanges = [name for _, name in above if "Exchange" in name]
            assert not exchanges or "Broadcast" not in exchanges[-1], plan


def list_part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_text_folder(folder):
    """The lines of a text folder, in the order of its part files."""
    return [
        line
        for part in list_part_files(folder)
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


@contextmanager
def track_shuffle_metrics(spark):
    """Yields a function that tells the block's ``tasks`` so far, and the ``rows`` and ``n_bytes`` they shuffled."""
    context = spark.sparkContext
    group = uuid.uuid4().hex

    def totals():
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        store = context._jsc.sc().statusStore()
        ids = {
            stage
            for job in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        for stage in ids - written.keys():
            if tracker.getStageInfo(stage):
                attempt = store.lastStageAttempt(stage)
                written[stage] = (
                    attempt.shuffleWriteRecords(),
                    attempt.shuffleWriteBytes(),
                    attempt.numCompleteTasks(),
                )
        rows, n_bytes, tasks = map(sum, zip((0, 0, 0), *written.values()))
        return SimpleNamespace(rows=rows, n_bytes=n_bytes, tasks=tasks)

    written = {}
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield totals
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
