"""Booking order of account ledger postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.parsing import strip_space
from sessionlens.operators.numbering import number_within_groups
from sessionlens.tables import read_table

# Direction flags of a posting: debit and credit.
DEBIT = "借"
CREDIT = "贷"


def booking_order(ledger: DataFrame) -> DataFrame:
    """Number each account's postings ``seq = 1, 2, ...`` in booking order.

    Order: date, then time (both as numbers, so ``93015`` equals ``093015``);
    within a second, debits before credits, debits by balance descending and
    credits by balance ascending; then amount ascending with NULL first; then
    the time text. Rows still tied are identical. The direction flag is output
    trimmed. Numbering is skew-safe: a very active account is spread over
    several tasks.
    """
    direction = strip_space("jdbz")
    flagged = ledger.withColumn("jdbz", direction)
    is_debit = F.col("jdbz") == F.lit(DEBIT)
    order = [
        F.col("hxjyrq").try_cast("bigint").asc_nulls_last(),
        F.col("hxjysj").try_cast("bigint").asc_nulls_last(),
        F.when(is_debit, 0).when(F.col("jdbz") == F.lit(CREDIT), 1).otherwise(2).asc(),
        F.when(is_debit, -F.col("zhye")).otherwise(F.col("zhye")).asc_nulls_last(),
        F.col("jyje").asc_nulls_first(),
        F.col("hxjysj").asc(),
    ]
    numbered = number_within_groups(flagged, ["org_no", "hqckzh"], order, "seq")
    return numbered.select("org_no", "hqckzh", "seq", "jdbz", "jyje", "zhye", "hxjyrq", "hxjysj")


def ledger_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's postings in booking order, numbered from 1."""
    return booking_order(read_table(spark, folder, "account_ledger"))


# DuckDB statement for cross-checking ledger_order.
LEDGER_ORDER_SQL = f"""
SELECT org_no, hqckzh, CAST(row_number() OVER (PARTITION BY org_no, hqckzh ORDER BY
    try_cast(hxjyrq AS BIGINT), try_cast(hxjysj AS BIGINT),
    CASE WHEN trim(jdbz) = '{DEBIT}' THEN 0 WHEN trim(jdbz) = '{CREDIT}' THEN 1 ELSE 2 END,
    CASE WHEN trim(jdbz) = '{DEBIT}' THEN -zhye ELSE zhye END, jyje NULLS FIRST, hxjysj) AS INTEGER) AS seq,
  trim(jdbz) AS jdbz, jyje, zhye, hxjyrq, hxjysj
FROM account_ledger
"""
