"""Typed fields out of JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(c: Column, schema: str, single_quotes: bool = False) -> Column:
    """The text read by ``schema`` if it is one whole JSON object, else NULL.

    Text after the object would go unnoticed, so it is read as the only member
    of an array. Text that closes this array early has just one member even when
    another is put behind it.
    """
    members = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": str(single_quotes).lower()})
    whole = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.when((F.size(members) == 1) & whole, F.get(members, F.lit(0)))


def json_int_field(c: Column, key: str) -> Column:
    """Integer value of ``key`` in a JSON object text, else NULL.

    Single-quoted strings and keys are accepted. Malformed text, a missing
    key, or a non-integer value at the key gives NULL.
    """
    return json_object(c, f"struct<`{key}`:int>", single_quotes=True).getField(key)


def json_array_fields(c: Column, schema: str) -> Column:
    """Array of structs out of a JSON array text (single quotes allowed)."""
    return F.from_json(c, f"array<struct<{schema}>>", {"allowSingleQuotes": "true"})
