"""Detect duplicate names and spelling variants that distort reports.

Reports group by exact name, so they merge distinct customers or warehouses that share a name and
split a single entity that was entered under several spellings.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    trim,
    when,
)

from freightloom.operators.lookup import lookup
from freightloom.operators.reshape import union_with_source
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_tables


def audit_duplicate_names(warehouses: DataFrame, customers: DataFrame) -> DataFrame:
    """Return dimension rows that share a name, ignoring case, surrounding spaces and Unicode form.

    ``namesakes`` is the number of rows with the same ``plain_name``. ``spellings`` is the number of
    distinct raw names among them, each of which appears as a separate report row.
    """
    dimensions = {
        "warehouses": warehouses.select("warehouse_id", "warehouse_name").toDF(
            "id", "name"
        ),
        "customers": customers.select("customer_id", "customer_name").toDF(
            "id", "name"
        ),
    }
    normalized_name = lower(trim(_normalize_nfc(col("name"))))
    names_df = union_with_source(dimensions, "table_name").withColumn(
        "plain_name", normalized_name
    )
    names_df = materialize(names_df, "names")
    group_keys = ["table_name", "plain_name"]
    duplicates_df = (
        names_df.groupBy(group_keys)
        .agg(
            count(lit(1)).alias("namesakes"), count_distinct("name").alias("spellings")
        )
        .where(col("namesakes") > 1)
    )
    return lookup(
        names_df, materialize(duplicates_df, "shared-names"), group_keys, row_id="id"
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Spark has no built-in, so non-ASCII text uses a pandas UDF."""

    @pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return coalesce(normalize_udf(when(octet_length(text) > length(text), text)), text)


def run_dq_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warehouses and customers that reports would merge or split because of their names."""
    return audit_duplicate_names(
        *read_tables(spark, data_dir, "warehouses", "customers")
    )
