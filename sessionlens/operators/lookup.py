"""Attaching user attributes to every action with a map-side join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.tables import read_table


def lookup_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Each action with its user's name and age; actions of unknown users are dropped.

    Spark broadcasts the user table while its files are small, so the action
    log isn't shuffled then; otherwise the join shuffles and hot users are split.
    """
    profile = users.select("user_id", "username", "age")
    return actions.select("user_id", "date", "action_time").join(profile, "user_id", "inner") \
        .select("user_id", "username", "age", "date", "action_time")


def broadcast_user_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every action of a known user with the user's name and age, times as stored."""
    return lookup_users(read_table(spark, folder, "visit_actions"), read_table(spark, folder, "user_profiles"))


BROADCAST_USER_LOOKUP_SQL = """
SELECT a.user_id, u.username, u.age, a.date, a.action_time
FROM visit_actions a JOIN user_profiles u ON a.user_id = u.user_id
"""
