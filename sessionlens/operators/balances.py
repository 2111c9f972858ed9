"""Account balances at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.operators.ledger import CREDIT, DEBIT
from sessionlens.operators.statements import final_balance, valid_postings
from sessionlens.tables import read_table, written

ACCOUNT = ["org_no", "hqckzh"]


def posting_time(date: str, time: str) -> str:
    """SQL for a posting's time from its date text and its time as the number HHmmss; NULL if either is impossible."""
    clock = f"try_cast({time} AS BIGINT)"
    return f"""CASE WHEN length({date}) = 8 AND {clock} BETWEEN 0 AND 235959 THEN try_cast(concat(
        substr({date}, 1, 4), '-', substr({date}, 5, 2), '-', substr({date}, 7, 2), ' ', lpad(CAST({clock} DIV 10000 AS STRING), 2, '0'), ':',
        lpad(CAST({clock} DIV 100 % 100 AS STRING), 2, '0'), ':', lpad(CAST({clock} % 100 AS STRING), 2, '0')) AS TIMESTAMP_NTZ) END"""


def balances_at(ledger: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Each account's balance at every moment from its first posting on.

    ``moments`` has a column moment (timestamp_ntz); by default it is the end of
    every day with a posting. A balance is what the latest postings up to the
    moment left, and NULL if these don't tell which of them came last.

    Each posting counts for the first moment that is not before it. Of an
    account's postings only the latest for a moment are kept, so even the most
    active account has no more rows than there are moments when its balances
    are carried on to later ones.
    """
    timed = valid_postings(ledger).withColumn("time", F.expr(posting_time("hxjyrq", "hxjysj"))).where("time is not null")
    seconds = written(timed.groupBy(*ACCOUNT, "time").agg(F.collect_set("zhye").alias("after"), F.collect_set("prior").alias("before"))
                      .select(*ACCOUNT, "time", final_balance("after", "before").alias("balance")), "balances-by-second")
    days = seconds.select(F.to_date("time").alias("day")).distinct()
    if moments is None:
        moments = days.select(F.expr("cast(day as timestamp_ntz) + interval '23:59:59' hour to second").alias("moment"))
    # From here on windows without a partition run over moments and days only.
    numbered = written(moments.where("moment is not null").distinct()
                       .withColumn("number", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("moment"))), "moments")
    of_day = numbered.groupBy(F.to_date("moment").alias("day")).agg(F.sort_array(F.collect_list(F.struct("moment", "number"))).alias("in_day"))
    later = F.min(F.get("in_day", F.lit(0))["number"]).over(Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    calendar = days.join(of_day, "day", "full").withColumn("later", later)

    next_in_day = F.get(F.filter("in_day", lambda m: m["moment"] >= F.col("time")), F.lit(0))["number"]
    known = (seconds.withColumn("day", F.to_date("time")).join(calendar, "day").withColumn("number", F.coalesce(next_in_day, "later"))
             .where("number is not null").groupBy(*ACCOUNT, "number").agg(F.max_by("balance", "time").alias("balance")))
    following = F.lead("number").over(Window.partitionBy(*ACCOUNT).orderBy("number"))
    last = numbered.agg(F.max("number").alias("last"))
    carried = known.withColumn("until", following - 1).join(F.broadcast(last), F.col("number") <= F.col("last"))
    lasting = carried.select(*ACCOUNT, "balance", F.explode(F.sequence("number", F.coalesce("until", "last"))).alias("number"))
    return lasting.join(numbered, "number").select(*ACCOUNT, "moment", "balance")


def balance_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's balance at the end of each day on which anything was posted."""
    return balances_at(read_table(spark, folder, "account_ledger"))


# DuckDB statement for cross-checking balance_as_of.
BALANCE_AS_OF_SQL = f"""
WITH p AS (
  SELECT org_no, hqckzh, zhye, round(CASE WHEN trim(jdbz) = '{DEBIT}' THEN zhye + jyje ELSE zhye - jyje END, 2) AS prior,
    CAST(try_strptime(hxjyrq || lpad(CAST(try_cast(hxjysj AS BIGINT) AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS TIMESTAMP) AS t
  FROM (SELECT DISTINCT * FROM account_ledger) WHERE trim(jdbz) IN ('{DEBIT}', '{CREDIT}')),
m AS (SELECT DISTINCT date_trunc('day', t) + INTERVAL '86399 seconds' AS moment FROM p WHERE t IS NOT NULL),
latest AS (SELECT org_no, hqckzh, moment, max(t) AS t FROM p JOIN m ON t <= moment GROUP BY ALL),
final AS (
  SELECT org_no, hqckzh, t, min(zhye) AS balance FROM p
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.org_no = p.org_no AND q.hqckzh = p.hqckzh AND q.t = p.t AND q.prior = p.zhye)
  GROUP BY ALL HAVING count(DISTINCT zhye) = 1)
SELECT org_no, hqckzh, moment, balance FROM latest LEFT JOIN final USING (org_no, hqckzh, t)
"""
