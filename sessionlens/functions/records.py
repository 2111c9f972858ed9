"""Pipe-joined ``key=value`` text records, encoded and decoded with array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "|"
PAIR_SEPARATOR = "="


def encode_record(fields: list[tuple[str, Column]]) -> Column:
    """``k1=v1|k2=v2|...`` in the given order; a NULL value is written as ``k=``."""
    pairs = [F.concat(F.lit(f"{key}{PAIR_SEPARATOR}"), F.coalesce(value.cast("string"), F.lit("")))
             for key, value in fields]
    return F.concat_ws(FIELD_SEPARATOR, *pairs)


def record_field(record: Column, key: str) -> Column:
    """Value of the first valid piece named ``key``, else NULL.

    A piece is valid when it holds exactly one ``=`` with text on both sides,
    so ``k=`` and ``k=a=b`` read as absent.
    """
    pieces = F.split(record, r"\|")
    valid = F.filter(pieces, lambda p: p.rlike(r"^[^=]+=[^=]+$"))
    matching = F.filter(valid, lambda p: F.substring_index(p, PAIR_SEPARATOR, 1) == F.lit(key))
    return F.substring_index(F.try_element_at(matching, F.lit(1)), PAIR_SEPARATOR, -1)
