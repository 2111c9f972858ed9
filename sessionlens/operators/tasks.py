"""Analysis tasks: parsing their JSON filters and fetching one task's parameters."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.json_fields import json_object
from sessionlens.functions.parsing import parse_day, parse_id_list, split_list_param
from sessionlens.sources.actions import date_range_predicate
from sessionlens.tables import read_table

# The nine filter keys of a task's JSON parameter text, in their documented order.
PARAM_KEYS = ["startDate", "endDate", "startAge", "endAge", "professionals", "cities", "sex",
              "keywords", "categoryIds"]

# Task run by the report jobs when the caller names none: a two-day cohort of
# women aged 19-53. Its range is short enough that the hourly sample quotas
# are not all floored to zero, as they are for month-long tasks.
DEFAULT_TASK_ID = 6


class TaskError(ValueError):
    """The task does not exist or its parameter text is not a JSON object."""


@dataclasses.dataclass(frozen=True)
class TaskParams:
    task_id: int
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None


def first_value(params: Column, key: str) -> Column:
    """Element 0 of the array stored under ``key``; later elements are ignored."""
    raw = F.try_element_at(params, F.lit(key))
    return F.try_element_at(F.from_json(raw, "array<string>"), F.lit(1))


def parse_params(tasks: DataFrame) -> DataFrame:
    """One row per task with its nine typed filters and a ``valid`` flag.

    The text is read as a map of raw JSON values first, so one malformed
    entry only nulls that filter; text that is not a JSON object makes the
    task invalid and every filter NULL.
    """
    params = json_object(F.col("task_param"), "map<string,string>")
    valid = params.isNotNull()
    first = {key: first_value(params, key) for key in PARAM_KEYS}

    def when_valid(c: Column) -> Column:
        return F.when(valid, c)

    return tasks.select(
        "task_id",
        valid.alias("valid"),
        when_valid(parse_day(first["startDate"])).alias("start_date"),
        when_valid(parse_day(first["endDate"])).alias("end_date"),
        when_valid(first["startAge"].try_cast("int")).alias("start_age"),
        when_valid(first["endAge"].try_cast("int")).alias("end_age"),
        when_valid(split_list_param(first["professionals"])).alias("professionals"),
        when_valid(split_list_param(first["cities"])).alias("cities"),
        when_valid(F.nullif(first["sex"], F.lit(""))).alias("sex"),
        when_valid(split_list_param(first["keywords"])).alias("keywords"),
        when_valid(parse_id_list(first["categoryIds"])).alias("category_ids"),
    )


def parse_task_params(spark: SparkSession, folder: str) -> DataFrame:
    """Every task's filters parsed out of its JSON parameter text."""
    return parse_params(read_table(spark, folder, "analysis_tasks"))


def _tuple(values):
    return None if values is None else tuple(values)


def _typed(row: Row) -> TaskParams:
    return TaskParams(
        task_id=row["task_id"],
        start_date=row["start_date"], end_date=row["end_date"],
        start_age=row["start_age"], end_age=row["end_age"],
        professionals=_tuple(row["professionals"]), cities=_tuple(row["cities"]),
        sex=row["sex"], keywords=_tuple(row["keywords"]),
        category_ids=_tuple(row["category_ids"]),
    )


def task_params(tasks: DataFrame, task_id: int) -> TaskParams:
    """Fetch and validate one task; the filter on ``task_id`` reaches the scan."""
    rows = parse_params(tasks.where(F.col("task_id") == F.lit(task_id))).limit(2).collect()
    if not rows:
        raise TaskError(f"unknown task {task_id}")
    row = rows[0]
    if not row["valid"]:
        raise TaskError(f"task {task_id} has a parameter text that is not a JSON object")
    return _typed(row)


def all_task_params(spark: SparkSession, folder: str) -> list[TaskParams]:
    """Every valid task; people set tasks up by hand, so there are few."""
    tasks = parse_task_params(spark, folder).where("valid and task_id is not null")
    return [_typed(row) for row in tasks.dropDuplicates(["task_id"]).collect()]


def tasks_of_day(tasks: Sequence[TaskParams | Row]) -> Column:
    """Ids of the tasks whose date range holds the row's ``date``."""
    ids = [F.when(date_range_predicate(F.col("date"), t.start_date, t.end_date), F.lit(t.task_id)) for t in tasks]
    return F.array_compact(F.array(*ids).cast("array<long>"))


def load_task_params(spark: SparkSession, folder: str, task_id: int) -> TaskParams:
    return task_params(read_table(spark, folder, "analysis_tasks"), task_id)


# DuckDB statement computing parse_task_params over the ``analysis_tasks`` view.
def first_sql(key: str) -> str:
    return f"json_extract_string(CASE WHEN valid THEN task_param END, '$.{key}[0]')"


def _text_list_sql(expr: str) -> str:
    return f"CASE WHEN nullif({expr}, '') IS NOT NULL THEN list_filter(string_split({expr}, ','), lambda p: p <> '') END"


def int_list_sql(expr: str) -> str:
    return (f"CASE WHEN nullif({expr}, '') IS NOT NULL THEN list_filter(list_transform(list_filter("
            f"list_transform(string_split({expr}, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[+-]?[0-9]+')),"
            f" lambda p: try_cast(p AS BIGINT)), lambda v: v IS NOT NULL) END")


def date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


TASK_PARAMS_SQL = f"""
WITH t AS (
  SELECT task_id, task_param,
    coalesce(json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) AS valid
  FROM analysis_tasks)
SELECT task_id, valid,
  {date_sql(first_sql('startDate'))} AS start_date,
  {date_sql(first_sql('endDate'))} AS end_date,
  try_cast({first_sql('startAge')} AS INTEGER) AS start_age,
  try_cast({first_sql('endAge')} AS INTEGER) AS end_age,
  {_text_list_sql(first_sql('professionals'))} AS professionals,
  {_text_list_sql(first_sql('cities'))} AS cities,
  nullif({first_sql('sex')}, '') AS sex,
  {_text_list_sql(first_sql('keywords'))} AS keywords,
  {int_list_sql(first_sql('categoryIds'))} AS category_ids
FROM t
"""
