"""Result store: a rerun replaces only its own task's rows, also when the new result is empty."""

import os

import pytest

from sessionlens.context import fresh_dir
from sessionlens.operators.tasks import TaskError
from sessionlens.plans.session_task import run_task
from sessionlens.sources.result_store import append_run, new_run_id, publish_run, read_published

SCHEMA = "task_id long, value string"


def _store(spark, store, task_id, values):
    run = new_run_id()
    df = spark.createDataFrame([(task_id, v) for v in values], SCHEMA)
    append_run(df, store, "results", run)
    publish_run(spark, store, [task_id], run)


def _read(spark, store):
    schema = spark.createDataFrame([], SCHEMA).schema
    return sorted(tuple(r) for r in read_published(spark, store, "results", schema).collect())


def test_rerun_replaces_only_its_task(spark):
    store = fresh_dir(spark, "store-test")
    _store(spark, store, 1, ["a", "b"])
    _store(spark, store, 2, ["c"])
    _store(spark, store, 1, ["d"])
    assert _read(spark, store) == [(1, "d"), (2, "c")]
    _store(spark, store, 1, [])
    assert _read(spark, store) == [(2, "c")]


def test_failing_task_writes_nothing(spark):
    folder = fresh_dir(spark, "tasks-only")
    # Made-up task rows: one valid, one with truncated JSON parameter text.
    spark.createDataFrame(
        [(1, "ok", "2026-03-01 00:00:00", None, None, "session", "created", '{"sex": ["female"]}'),
         (2, "broken", "2026-03-01 00:00:00", None, None, "session", "created", '{"startDate": ["2026-03')],
        "task_id long, task_name string, create_time string, start_time string, finish_time string, "
        "task_type string, task_status string, task_param string",
    ).write.parquet(f"{folder}/analysis_tasks.parquet")
    store = fresh_dir(spark, "store-fail")
    with pytest.raises(TaskError):
        run_task(spark, folder, 2, store)
    with pytest.raises(TaskError):
        run_task(spark, folder, 999, store)
    assert not os.path.exists(store)
