"""Daily statements of bank accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.parsing import strip_space
from sessionlens.operators.ledger import CREDIT, DEBIT
from sessionlens.tables import read_table

ACCOUNT_DAY = ["org_no", "hqckzh", "hxjyrq"]


def _only(values: Column) -> Column:
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def valid_postings(ledger: DataFrame) -> DataFrame:
    """Debits and credits, repeated rows once, each with its ``prior`` balance."""
    debit, amount = F.col("way") == F.lit(DEBIT), F.col("jyje")
    return (ledger.distinct().withColumn("way", strip_space("jdbz")).where(F.col("way").isin(DEBIT, CREDIT))
            .withColumn("prior", F.round(F.when(debit, F.col("zhye") + amount).otherwise(F.col("zhye") - amount), 2)))


def final_balance(after: str, before: str) -> Column:
    """The one balance that was left but not started from; NULL if there is not exactly one."""
    return _only(F.array_except(after, before))


def daily_statements(ledger: DataFrame) -> DataFrame:
    """One row per account and day: totals, opening and closing balance, and whether they add up.

    Postings of one second have no order of their own, but each starts from the
    balance another one left. The balance that none of them starts from is where
    the second ends, and the one that none of them left is where it begins. So
    postings are first summed up by second, and days need no sorting.
    """
    debit, amount = F.col("way") == F.lit(DEBIT), F.col("jyje")
    seconds = valid_postings(ledger).groupBy(*ACCOUNT_DAY, F.col("hxjysj").try_cast("bigint").alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(debit, amount)).alias("debits"), F.sum(F.when(~debit, amount)).alias("credits"),
        F.collect_set("zhye").alias("after"), F.collect_set("prior").alias("before"))
    days = seconds.groupBy(*ACCOUNT_DAY).agg(
        F.sum("n").alias("posting_count"),
        F.coalesce(F.sum("debits"), F.lit(0.0)).alias("debit_total"), F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credit_total"),
        F.min_by(_only(F.array_except("before", "after")), "time").alias("opening_balance"),
        F.max_by(final_balance("after", "before"), "time").alias("closing_balance"))
    expected = F.col("opening_balance") + F.col("credit_total") - F.col("debit_total")
    return days.withColumn("balanced", F.round(expected, 2) == F.round("closing_balance", 2))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's daily statement."""
    return daily_statements(read_table(spark, folder, "account_ledger"))


# DuckDB statement for cross-checking account_statements.
ACCOUNT_STATEMENTS_SQL = f"""
WITH p AS (
  SELECT *, try_cast(hxjysj AS BIGINT) AS t, trim(jdbz) = '{DEBIT}' AS debit,
    round(CASE WHEN trim(jdbz) = '{DEBIT}' THEN zhye + jyje ELSE zhye - jyje END, 2) AS prior
  FROM (SELECT DISTINCT * FROM account_ledger) WHERE trim(jdbz) IN ('{DEBIT}', '{CREDIT}')),
d AS (
  SELECT org_no, hqckzh, hxjyrq, count(*) AS posting_count, coalesce(sum(jyje) FILTER (WHERE debit), 0) AS debit_total,
    coalesce(sum(jyje) FILTER (WHERE NOT debit), 0) AS credit_total, min(t) AS first, max(t) AS last
  FROM p GROUP BY ALL),
o AS (
  SELECT org_no, hqckzh, hxjyrq, min(prior) AS balance FROM p JOIN d USING (org_no, hqckzh, hxjyrq)
  WHERE t = first AND NOT EXISTS (SELECT 1 FROM p q WHERE q.org_no = p.org_no AND q.hqckzh = p.hqckzh AND q.hxjyrq = p.hxjyrq AND q.t = p.t AND q.zhye = p.prior)
  GROUP BY ALL HAVING count(DISTINCT prior) = 1),
c AS (
  SELECT org_no, hqckzh, hxjyrq, min(zhye) AS balance FROM p JOIN d USING (org_no, hqckzh, hxjyrq)
  WHERE t = last AND NOT EXISTS (SELECT 1 FROM p q WHERE q.org_no = p.org_no AND q.hqckzh = p.hqckzh AND q.hxjyrq = p.hxjyrq AND q.t = p.t AND q.prior = p.zhye)
  GROUP BY ALL HAVING count(DISTINCT zhye) = 1)
SELECT org_no, hqckzh, hxjyrq, posting_count, debit_total, credit_total,
  o.balance AS opening_balance, c.balance AS closing_balance,
  round(o.balance + credit_total - debit_total, 2) = round(c.balance, 2) AS balanced
FROM d LEFT JOIN o USING (org_no, hqckzh, hxjyrq) LEFT JOIN c USING (org_no, hqckzh, hxjyrq)
"""
