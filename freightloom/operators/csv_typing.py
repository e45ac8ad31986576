"""Parse numbered CSV lines into typed rows, mapping fields to columns by each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from freightloom.functions.csv_fields import split_fields, parse_field
from freightloom.operators.lookup import lookup
from freightloom.operators.reshape import evaluate_once
from freightloom.operators.rules import any_of
from freightloom.schemas import StarTable
from freightloom.sources.scratch import materialize

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

LINE_COLUMNS = ("file_name", "line_no", "line")


def read_headers(lines: DataFrame, table: StarTable) -> DataFrame:
    """Return the column positions for each file whose header has exactly the table's columns."""
    header_names = col("names")
    positions = [
        (array_position(header_names, column) - 1).cast("int")
        for column in table.columns
    ]
    return (
        lines.where(col("line_no") == 1)
        .select("file_name", split_fields(col("line")).alias("names"))
        .where(sort_array(header_names) == lit(sorted(table.columns)))
        .select("file_name", array(*positions).alias("places"))
    )


def map_fields_to_columns(lines: DataFrame, table: StarTable) -> DataFrame:
    """Return each data line with a ``well_formed`` flag and, if true, each column's raw string."""
    headers = materialize(read_headers(lines, table), "headers")
    data_lines = lines.where(col("line_no") != 1)
    well_formed = isnotnull("places") & size("fields").eqNullSafe(len(table.columns))
    raw_columns = [
        when(well_formed, get("fields", get("places", index))).alias(column)
        for index, column in enumerate(table.columns)
    ]
    return (
        lookup(data_lines, headers, ["file_name"], row_id="line_no", how="left")
        .select("*", evaluate_once(fields=split_fields(col("line"))))
        .select(*LINE_COLUMNS, well_formed.alias("well_formed"), *raw_columns)
    )


def parse_column(table: StarTable, column: str) -> Column:
    """Parse a string column to its schema type, returning null for empty or invalid values."""
    return parse_field(
        col(column), table.schema[column].dataType, table.lengths.get(column)
    )


def parse_lines(lines: DataFrame, table: StarTable) -> DataFrame:
    """Parse each data line into an ``outcome`` and typed columns, which are null unless it is ``OK``."""
    parsed_values = {
        f"typed_{column}": parse_column(table, column) for column in table.columns
    }
    has_bad_value = any_of(
        (col(column) != "") & isnull(f"typed_{column}") for column in table.columns
    )
    outcome = (
        when(~col("well_formed"), MALFORMED)
        .when(has_bad_value, BAD_VALUE)
        .otherwise(OK)
    )
    is_ok = col("outcome") == OK
    typed_columns = [
        when(is_ok, col(f"typed_{column}")).alias(column) for column in table.columns
    ]
    return (
        map_fields_to_columns(lines, table)
        .select("*", evaluate_once(**parsed_values))
        .withColumn("outcome", outcome)
        .select(*LINE_COLUMNS, "outcome", *typed_columns)
    )
