"""Preparation job that transforms raw bookings into star schema CSV files and a flat file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from freightloom.operators.reshape import union_with_source
from freightloom.operators.versions import deduplicate_by_key
from freightloom.operators.views import build_flat_export
from freightloom.plans.loading.bulk_load import count_line_outcomes, load_folder
from freightloom.plans.loading.calendar import build_calendar
from freightloom.plans.loading.derive import derive_shipments, is_complete
from freightloom.plans.loading.summary import load_summary, status_counts
from freightloom.schemas import CUSTOMERS, WAREHOUSES
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import create_scratch_folder
from freightloom.sources.tables import read_table, read_tables

DEFAULT_AS_OF = date(2026, 6, 30)


def prepare_shipments(
    bookings: DataFrame,
    warehouses: DataFrame,
    customers: DataFrame,
    as_of: date,
    output_dir: str,
) -> Output:
    """Derive one shipment per complete, deduplicated booking and publish all outputs together.

    CSV outputs: ``shipments``, ``warehouses``, ``customers``, ``date_dim`` and ``flat_file``.
    Parquet outputs: ``facts`` (the same shipments), the quarantined ``incomplete_bookings``, and
    the audit metrics ``status_counts`` and ``load_summary``. A rerun overwrites them all.
    """
    output = Output(bookings.sparkSession, output_dir)
    complete_df = deduplicate_by_key(bookings.where(is_complete()), "shipment_id")
    output.replace_all(
        {
            "facts": derive_shipments(complete_df, as_of),
            "incomplete_bookings": bookings.where(~is_complete()).distinct(),
        }
    )
    fact_df = output.read("facts")
    exports = {
        "shipments": fact_df,
        "warehouses": warehouses,
        "customers": customers,
        "date_dim": build_calendar(fact_df, as_of),
        "flat_file": build_flat_export(fact_df, warehouses, customers),
    }
    audit_tables = {
        "status_counts": status_counts(fact_df),
        "load_summary": load_summary(fact_df),
    }
    run_in_parallel(
        output.spark,
        lambda: output.replace_all(exports, "csv"),
        lambda: output.replace_all(audit_tables),
    )
    output.publish()
    return output


def run_prepare_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Derive shipments from bookings, export the star schema, and return the shipments."""
    tables = read_tables(spark, data_dir, "bookings", "warehouses", "customers")
    output_dir = output_dir or create_scratch_folder(spark, "prepared")
    return prepare_shipments(*tables, as_of, output_dir).read("facts")


def run_bookings_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Prepare bookings as CSV, load the files into a new star schema, and count rows by outcome.

    The loader expects one row per line, so warehouse and customer rows with embedded newlines are
    not exported. They are quarantined in the ``set_aside`` folder and counted as ``line_break``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "new-star")
    valid_dfs, rejected_by_table = [], {}
    for table in (WAREHOUSES, CUSTOMERS):
        df = read_table(spark, data_dir, table.name)
        has_newline = concat_ws("", *table.lengths).contains("\n")
        valid_dfs.append(df.where(~has_newline))
        rejected_by_table[table.name] = df.where(has_newline).withColumn(
            "reason", lit("line_break")
        )
    quarantine = Output(spark, f"{output_dir}/set_aside")
    quarantine.replace_all(rejected_by_table)
    quarantine.publish()

    prepare_shipments(
        read_table(spark, data_dir, "bookings"), *valid_dfs, as_of, f"{output_dir}/csv"
    )
    star = load_folder(spark, f"{output_dir}/csv", f"{output_dir}/star", run_id=None)
    reasons_df = union_with_source(
        {name: quarantine.read(name).select("reason") for name in rejected_by_table},
        "target",
    )
    return count_line_outcomes(star).union(
        reasons_df.groupBy("target", "reason").count()
    )
