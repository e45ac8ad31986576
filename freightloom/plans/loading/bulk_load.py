"""Bulk load job: load the four CSV tables into a typed star schema, enforcing all constraints."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from freightloom.operators import rules
from freightloom.operators.csv_typing import LINE_COLUMNS, OK, parse_lines
from freightloom.operators.lookup import lookup
from freightloom.operators.reshape import union_with_source
from freightloom.operators.views import build_detail_view
from freightloom.plans.kpis.procedures import compute_warehouse_summary
from freightloom.schemas import DIMENSIONS, SHIPMENTS, STAR_TABLES, StarTable
from freightloom.sources.csv_lines import read_lines, read_star_lines
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from freightloom.sources.tables import StarSchema

_LINE_ID_COLUMNS = ("file_name", "line_no")


def load_star(lines: Mapping[str, DataFrame], output_dir: str, run_id: str) -> Output:
    """Load each table from its numbered CSV lines; every data line is loaded or quarantined.

    Dimensions are loaded first, and shipments are validated against the accepted dimension rows.
    The dimensions are checkpointed as a draft, so a retry with the same ``run_id`` resumes at the
    fact table. Readers see the previous version until all four tables are published atomically.
    """
    spark = lines[SHIPMENTS.name].sparkSession
    output = Output(spark, output_dir)
    if output.notes.get("loaded") == run_id:
        return output

    def parse_and_validate(table: StarTable) -> DataFrame:
        return validate_typed_lines(parse_lines(lines[table.name], table), table)

    def stage_dimension(table: StarTable) -> None:
        stage_table(
            output,
            table,
            reject_duplicate_keys(parse_and_validate(table), table),
            lines[table.name],
        )

    def stage_dimensions() -> None:
        if not output.resume_draft(run_id):
            for table in STAR_TABLES:
                output.forget(table.name, _quarantine_table_name(table))
            run_in_parallel(
                spark, *(partial(stage_dimension, table) for table in DIMENSIONS)
            )
            output.save_draft(run_id)

    with short_lived_scratch(spark):
        # Parsing the fact table does not depend on the dimensions, so run both in parallel.
        parsed_df, _ = run_in_parallel(
            spark, partial(parse_and_validate, SHIPMENTS), stage_dimensions
        )
        dimensions = {table.name: output.read(table.name) for table in DIMENSIONS}
        validated_df = reject_duplicate_keys(
            validate_foreign_keys(parsed_df, dimensions), SHIPMENTS
        )
        stage_table(output, SHIPMENTS, validated_df, lines[SHIPMENTS.name])
    output.notes["loaded"] = run_id
    output.publish()
    return output


def read_loaded_star(output: Output) -> StarSchema:
    """Read the star schema published by ``load_star``."""
    return StarSchema(**{table.name: output.read(table.name) for table in STAR_TABLES})


def quarantine(output: Output) -> DataFrame:
    """Return all lines rejected by a load or append, with target table and first failure reason."""
    tables = [table for table in STAR_TABLES if _quarantine_table_name(table) in output]
    return union_with_source(
        {table.name: output.read(_quarantine_table_name(table)) for table in tables},
        "target",
    )


def count_line_outcomes(output: Output) -> DataFrame:
    """Count each table's loaded lines, and its rejected lines by reason."""
    loaded_dfs = {
        table.name: output.read(table.name).select(lit("loaded"))
        for table in STAR_TABLES
    }
    rejected_df = quarantine(output).select("target", col("reason").alias("outcome"))
    grouped = rejected_df.union(union_with_source(loaded_dfs, "target")).groupBy(
        "target", "outcome"
    )
    return grouped.agg(count(lit(1)).alias("lines"))


def validate_typed_lines(parsed_df: DataFrame, table: StarTable) -> DataFrame:
    """Set ``reason`` to the first failed row-level check and materialize rows without raw text."""
    reason = (
        when(col("outcome") != OK, col("outcome"))
        .when(rules.has_any_null(table.required), "missing_value")
        .when(rules.violates_any_check(table), "check")
    )
    validated_df = parsed_df.select(
        *_LINE_ID_COLUMNS, reason.alias("reason"), *table.columns
    )
    return materialize(validated_df, table.name).withColumn(
        "line_id", xxhash64(*_LINE_ID_COLUMNS)
    )


def validate_foreign_keys(
    validated_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject otherwise valid shipment rows that violate a foreign key constraint."""
    flagged_df = rules.flag_unknown_references(
        validated_df, dimensions, row_id="line_id"
    )
    is_orphan = rules.any_of(col(f"unknown_{column}") for column in rules.FOREIGN_KEYS)
    reason = coalesce("reason", when(is_orphan, "foreign_key"))
    return flagged_df.withColumn("reason", reason).select(validated_df.columns)


def reject_duplicate_keys(validated_df: DataFrame, table: StarTable) -> DataFrame:
    """Keep the first valid row for each primary key and reject later ones as duplicates.

    Only keys and line positions are shuffled to find duplicate keys. Duplicates are normally rare,
    so joining them back avoids shuffling the wide rows.
    """
    line_position = struct(*_LINE_ID_COLUMNS)
    duplicate_keys = (
        validated_df.where(isnull("reason"))
        .groupBy(table.key)
        .agg(F.min(line_position).alias("first"), count(lit(1)).alias("lines"))
        .where(col("lines") > 1)
    )
    first_occurrences = materialize(duplicate_keys.drop("lines"), "contested-keys")
    joined_df = lookup(
        validated_df, first_occurrences, [table.key], row_id="line_id", how="left"
    )
    reason = coalesce("reason", when(line_position > col("first"), "duplicate_key"))
    return joined_df.withColumn("reason", reason)


def stage_table(
    output: Output, table: StarTable, validated_df: DataFrame, lines: DataFrame
) -> None:
    """Append valid rows to the table and rejected rows to its quarantine, without publishing.

    Raw text is joined from ``lines`` only for rejected rows, which are normally rare.
    """

    def write_quarantine() -> None:
        rejected_df = validated_df.where(isnotnull("reason")).select(
            *_LINE_ID_COLUMNS, "reason"
        )
        raw_df = lines.select(*LINE_COLUMNS)
        rejected_df = lookup(
            raw_df,
            materialize(rejected_df, "rejects"),
            _LINE_ID_COLUMNS,
            row_id="line_no",
        )
        output.append(
            _quarantine_table_name(table),
            rejected_df.select(*_LINE_ID_COLUMNS, "reason", "line"),
        )

    valid_df = validated_df.where(isnull("reason")).select(*table.columns)
    run_in_parallel(
        output.spark, partial(output.append, table.name, valid_df), write_quarantine
    )


def _quarantine_table_name(table: StarTable) -> str:
    return f"{table.name}_quarantine"


def load_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_id: str | None
) -> Output:
    """Run ``load_star`` on the CSV files in ``data_dir``. Without a ``run_id``, start a new load."""
    output_dir = output_dir or create_scratch_folder(spark, "star")
    return load_star(
        read_star_lines(spark, data_dir), output_dir, run_id or uuid4().hex
    )


def run_star_bulk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the star schema from CSV, enforcing all constraints, and return the loaded shipments."""
    return load_folder(spark, data_dir, output_dir, run_id).read(SHIPMENTS.name)


def run_load_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the star schema from CSV and return the rejected lines with their reasons."""
    return quarantine(load_folder(spark, data_dir, output_dir, run_id))


def run_csv_to_warehouse_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the star schema from CSV and summarise the published data per warehouse."""
    star = read_loaded_star(load_folder(spark, data_dir, output_dir, run_id))
    return compute_warehouse_summary(build_detail_view(star))


def run_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shipment CSV line and return its typed values or its parse error."""
    return parse_lines(read_lines(spark, data_dir, SHIPMENTS.name), SHIPMENTS).drop(
        "line"
    )
