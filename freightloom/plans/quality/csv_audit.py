"""Audit incoming CSV data for parse errors, by column and error type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from freightloom.functions.csv_fields import has_valid_format
from freightloom.operators.csv_typing import map_fields_to_columns, parse_column
from freightloom.operators.reshape import evaluate_once, union_with_source
from freightloom.schemas import STAR_TABLES, StarTable
from freightloom.sources.csv_lines import read_star_lines

_EMPTY, _FITS, _TOO_LARGE, _UNREADABLE = range(4)


def audit_fields(lines: DataFrame, table: StarTable) -> DataFrame:
    """Count non-empty and invalid fields per column, considering only well-formed lines.

    ``unreadable`` fields do not match the data type's format; ``too_large`` ones match but overflow.
    """
    parse_statuses = {
        field.name: when(col(field.name) == "", _EMPTY)
        .when(parse_column(table, field.name).isNotNull(), _FITS)
        .when(has_valid_format(col(field.name), field.dataType), _TOO_LARGE)
        .otherwise(_UNREADABLE)
        for field in table.schema
    }
    counts = [
        struct(
            lit(column).alias("column_name"),
            count_if(col(column) != _EMPTY).alias("checked"),
            count_if(col(column) == _UNREADABLE).alias("unreadable"),
            count_if(col(column) == _TOO_LARGE).alias("too_large"),
        )
        for column in table.columns
    ]
    return (
        map_fields_to_columns(lines, table)
        .where("well_formed")
        .select(evaluate_once(**parse_statuses))
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )


def run_dq_length_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable and oversized fields per column in the four tables' CSV input."""
    lines = read_star_lines(spark, data_dir)
    audits = {
        table.name: audit_fields(lines[table.name], table) for table in STAR_TABLES
    }
    return union_with_source(audits, "target")
