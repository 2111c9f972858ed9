from datetime import datetime

from sessionlens.operators.balances import balances_at
from sessionlens.schemas import TABLE_SCHEMAS


def test_balances_at_given_moments(spark):
    rows = [("1", "a", "贷", 10.0, 10.0, "20260301", "93015"), ("1", "a", "贷", 5.0, 15.0, "20260301", "093016"),
            ("1", "a", "借", 1.0, 14.0, "20260303", "0"), ("1", "a", "借", 1.0, 13.0, "20260303", "0"),
            ("1", "a", "借", 9.0, 4.0, "20260230", "1"), ("1", "a", "借", 9.0, 4.0, "20260303", "246000"),
            ("1", "b", "贷", None, 7.0, "20260302", "120000"), ("1", "b", " 贷 ", 1.0, 9.0, "20260302", "120000"), ("1", "c", "?", 1.0, 1.0, "20260301", "1")]
    ledger = spark.createDataFrame(rows, TABLE_SCHEMAS["account_ledger"])
    at = [datetime(2026, 3, 1, 9, 30, 14), datetime(2026, 3, 1, 9, 30, 15), datetime(2026, 3, 1, 9, 30, 20), datetime(2026, 3, 2, 12), datetime(2026, 3, 5), datetime(2026, 3, 5)]
    moments = spark.createDataFrame([(t,) for t in at], "moment timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in balances_at(ledger, moments).collect())
    # Account b's two postings don't tell which came last.
    assert got == [("a", at[1], 10.0), ("a", at[2], 15.0), ("a", at[3], 15.0), ("a", at[4], 13.0), ("b", at[3], None), ("b", at[4], None)]
    assert balances_at(ledger.limit(0)).count() == 0 and balances_at(ledger, moments.limit(0)).count() == 0
