"""Product attributes held as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.json_fields import json_int_field
from sessionlens.tables import read_table


def product_status(products: DataFrame) -> DataFrame:
    """product_id and the integer ``product_status`` of its JSON attributes (else NULL)."""
    return products.select("product_id", json_int_field(F.col("extend_info"), "product_status")
                           .alias("product_status"))


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The product status read out of every product's JSON attribute text."""
    return product_status(read_table(spark, folder, "product_catalog"))


# DuckDB statement for cross-checking extract_json_fields: single quotes are
# normalized to double quotes first, since DuckDB's JSON reader is strict.
EXTRACT_JSON_FIELDS_SQL = """
WITH p AS (SELECT product_id, CASE WHEN json_valid(replace(extend_info, '''', '"'))
                                   THEN replace(extend_info, '''', '"') END AS js FROM product_catalog)
SELECT product_id,
  CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.product_status') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(json_extract(js, '$.product_status') AS INTEGER) END AS product_status
FROM p
"""
