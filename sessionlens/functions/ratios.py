"""Exact ratio rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(count: Column, total: Column, places: int = 2) -> Column:
    """``count / total`` rounded half up to ``places`` decimals, in integer arithmetic.

    Going through a double first would round 29/200 down to 0.14; the integer
    form ``(2 * 10^p * c + n) div (2 * n)`` gives 0.15. NULL when ``total`` is 0.
    """
    scale = 10 ** places
    numerator = count.cast("long") * (2 * scale) + total.cast("long")
    rounded = F.when(total > 0, F.call_function("div", numerator, total.cast("long") * 2))
    return (rounded.cast("long") / F.lit(float(scale))).cast("double")
