"""All tasks in one run store what a run of each task stores."""

from collections import Counter

from sessionlens.operators import ranking, sampling
from sessionlens.operators.tasks import all_task_params
from sessionlens.plans import all_tasks, session_task
from tests.compare import spark_rows

SINGLE = {
    "session_aggr_stat": session_task.session_aggr_stat,
    "session_random_extract": sampling.session_random_extract,
    "top_ten_category": ranking.top_categories,
    "top_ten_session": ranking.top_sessions_per_category,
    "session_detail": session_task.session_detail,
}


def test_equals_single_runs(spark, sf001, tmp_path):
    tasks = all_task_params(spark, sf001)
    stored = all_tasks.store_all_tasks(spark, sf001, tasks, str(tmp_path / "store"))
    narrow = sorted(tasks, key=lambda t: (t.category_ids is None, t.keywords is None, t.task_id))
    for task_id in {6, 11, narrow[0].task_id}:
        for table, job in SINGLE.items():
            alone = job(spark, sf001, task_id=task_id)
            together = stored[table].where(f"task_id = {task_id}").select(*alone.columns)
            assert Counter(spark_rows(together)) == Counter(spark_rows(alone)), (table, task_id)


def test_one_row_for_each_valid_task(spark, odd):
    rows = all_tasks.run_all_tasks(spark, odd).collect()
    assert sorted(r["task_id"] for r in rows) == sorted(t.task_id for t in all_task_params(spark, odd))
    assert all(r["top_session_count"] <= 10 * len(r["top_category_ids"]) and r["detail_count"] >= r["sampled_session_count"] for r in rows)
