"""CSV exports of the star schema: the denormalized dashboard file and the four tables as is."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    length,
    lit,
    map_from_entries,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType, StringType, StructField

from freightloom.functions.arithmetic import as_column, hundredths, zero_if_null
from freightloom.operators.reshape import explode_records, union_with_source
from freightloom.operators.views import build_flat_export
from freightloom.schemas import FLAT_FILE
from freightloom.sources.csv_files import publish_csv_at, read_csv
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import create_scratch_folder
from freightloom.sources.tables import StarSchema, read_star, read_tables


class ExportMismatchError(RuntimeError):
    """Raised when the rows read back from an export differ from the rows written."""


def export_flat_file(
    shipments: DataFrame, warehouses: DataFrame, customers: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite and publish the CSV table ``flat_file``, then read it back with its schema."""
    output = Output(shipments.sparkSession, output_dir)
    output.replace(
        "flat_file", build_flat_export(shipments, warehouses, customers), "csv"
    )
    output.publish()
    return output.read("flat_file")


def export_star(star: StarSchema, output_dir: str) -> StarSchema:
    """Write each table as CSV and publish only if all pass a round-trip checksum comparison."""
    output = Output(star.shipments.sparkSession, output_dir)
    tables = vars(star)

    def export_table(name: str) -> None:
        output.replace(name, tables[name], "csv")
        expected = _compute_checksum(tables[name])
        actual = _compute_checksum(output.read(name))
        if expected != actual:
            raise ExportMismatchError(
                f"{name}: wrote {expected}, but read back {actual}"
            )

    run_in_parallel(output.spark, *(partial(export_table, name) for name in tables))
    output.publish()
    return StarSchema(**{name: output.read(name) for name in tables})


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and sum of 64-bit row hashes, to compare tables without a shuffle."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *(isnull(column) for column in df.columns))
    return df.agg(
        count(lit(1)).alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("checksum"),
    ).first()


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total length for strings.

    All columns are unpivoted into one (column, value) aggregation, so the source is scanned once.
    """
    encoded_values = (
        {"place": index, **_encode_profile_value(field)}
        for index, field in enumerate(df.schema)
    )
    is_null = isnull("text") & isnull("number")
    column_stats_df = (
        df.select(explode_records(encoded_values))
        .groupBy("place", "text", "number")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(length("text") * col("count")).alias("total_length"),
        )
    )
    metrics = struct(*column_stats_df.columns[1:])
    metrics_by_index = map_from_entries(collect_list(struct("place", metrics))).alias(
        "by_place"
    )

    def get_metric(index: int, name: str) -> Column:
        return zero_if_null(col("by_place")[index][name])

    profile_records = (
        {
            "column_name": field.name,
            **{
                name: get_metric(index, name)
                for name in ("row_count", "null_count", "distinct_count")
            },
            "total_length": when(
                lit(isinstance(field.dataType, StringType)),
                get_metric(index, "total_length"),
            ),
        }
        for index, field in enumerate(df.schema)
    )
    return column_stats_df.agg(metrics_by_index).select(
        explode_records(profile_records)
    )


def _encode_profile_value(field: StructField) -> dict[str, Column]:
    """Keep strings as text and encode other types as longs, far cheaper to build and compare."""
    value = col(field.name)
    null_literal = lit(None)
    if isinstance(field.dataType, StringType):
        return {"text": value, "number": null_literal.cast("long")}
    convert = {DateType: unix_date, DecimalType: hundredths}.get(
        type(field.dataType), as_column
    )
    return {"text": null_literal.cast("string"), "number": convert(value).cast("long")}


def run_flat_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Export the flat CSV table for dashboards and return it as read back.

    Write either to ``output_dir`` for downstream jobs or to a fixed ``address`` for external tools.
    """
    if output_dir and address:
        raise ValueError("Give an output folder or an address, not both.")
    tables = read_tables(spark, data_dir, "shipments", "warehouses", "customers")
    if address:
        publish_csv_at(build_flat_export(*tables), address)
        return read_csv(spark, FLAT_FILE, address)
    return export_flat_file(
        *tables, output_dir or create_scratch_folder(spark, "flat-file")
    )


def run_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, verify it, and profile every column as read back."""
    output_dir = output_dir or create_scratch_folder(spark, "star-csv")
    exported_star = export_star(read_star(spark, data_dir), output_dir)
    profiles = {name: profile_columns(df) for name, df in vars(exported_star).items()}
    return union_with_source(profiles, "table_name")
