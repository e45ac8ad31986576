"""Helpers for unioning, unpivoting, re-aggregating and exploding DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, inline, lit, struct, when

from freightloom.functions.arithmetic import ColumnOrName, zero_if_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def unpivot_datasets(
    datasets: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Unpivot chart datasets (a label, then numeric columns) to ``label, measure, value`` rows."""

    def unpivot(rows: DataFrame) -> DataFrame:
        label, *measures = rows.columns
        records = (
            {"measure": name, "value": col(name).cast("double")} for name in measures
        )
        return rows.select(
            col(label).cast("string").alias("label"), explode_records(records)
        )

    return union_with_source(
        {name: unpivot(df) for name, df in datasets.items()}, source_column
    )


def add_up(
    rows: DataFrame, by: Iterable[ColumnOrName], columns: Iterable[str]
) -> DataFrame:
    """Sum counts and totals to a coarser grain, preserving column names and types."""
    schema = rows.schema
    sums = [
        zero_if_null(F.sum(name)).cast(schema[name].dataType).alias(name)
        for name in columns
    ]
    return rows.groupBy(*by).agg(*sums)


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Return a generator expression that emits one row per record; plain values become literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Return a generator expression that adds expensive columns, evaluated once per row.

    Catalyst inlines a projected expression into every filter and join condition that references
    it. It does not push those predicates below a generator, which avoids repeated evaluation.
    """
    return explode_records([columns])


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as an alphabetically sorted array."""
    names = [when(conditions[name], name).otherwise("") for name in sorted(conditions)]
    return array_remove(array(*names), "")
