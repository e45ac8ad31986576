"""Append job: incrementally load CSV files into an existing star schema."""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_csv, when

from freightloom.operators.csv_typing import OK, parse_lines
from freightloom.operators.lookup import lookup, prefilter_by_keys
from freightloom.operators.reshape import union_all
from freightloom.plans.loading import bulk_load
from freightloom.schemas import (
    DIMENSIONS,
    MONEY_TOTAL,
    SHIPMENTS,
    STAR_TABLES,
    StarTable,
)
from freightloom.sources.csv_lines import read_lines
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from freightloom.sources.tables import read_star

AUDIT_TABLE = "append_accounts"


def append_to_star(
    output: Output, parsed_dfs: Mapping[str, DataFrame], run_id: str
) -> DataFrame:
    """Append parsed rows to any of the four star schema tables and return audit counts for all rows.

    Existing rows are neither revalidated nor rewritten. New rows are validated as in a bulk load,
    except that foreign key and duplicate key checks also consider existing rows. Dimension and fact
    tables are published atomically, so an interrupted run publishes nothing. Repeating the
    ``run_id`` of the last completed run only returns its audit counts.
    """
    if output.notes.get("appended") == run_id:
        return output.read(AUDIT_TABLE)
    existing_dfs = {table.name: output.read(table.name) for table in STAR_TABLES}
    audit_dfs = [
        _count_outcomes(table, existing_dfs[table.name], lit(None), lit("kept"))
        for table in STAR_TABLES
    ]

    def append_table(table: StarTable) -> DataFrame:
        validated_df = bulk_load.validate_typed_lines(parsed_dfs[table.name], table)
        if table is SHIPMENTS:
            dimensions = {
                dimension.name: output.read(dimension.name) for dimension in DIMENSIONS
            }
            validated_df = bulk_load.validate_foreign_keys(validated_df, dimensions)
        validated_df = bulk_load.reject_duplicate_keys(
            _reject_existing_keys(validated_df, existing_dfs[table.name], table), table
        )
        bulk_load.stage_table(output, table, validated_df, parsed_dfs[table.name])
        return _count_outcomes(
            table, validated_df, col("file_name"), coalesce("reason", lit("appended"))
        )

    with short_lived_scratch(output.spark):
        for tables in (DIMENSIONS, [SHIPMENTS]):
            tasks = (
                partial(append_table, table)
                for table in tables
                if table.name in parsed_dfs
            )
            audit_dfs += run_in_parallel(output.spark, *tasks)
        output.replace(AUDIT_TABLE, union_all(audit_dfs))
    output.notes["appended"] = run_id
    output.publish()
    return output.read(AUDIT_TABLE)


def _reject_existing_keys(
    validated_df: DataFrame, existing_df: DataFrame, table: StarTable
) -> DataFrame:
    """Reject rows whose primary key already exists, scanning only the incoming key range."""
    new_keys = validated_df.select(table.key)
    min_key, max_key = (
        new_keys.agg(agg_fn(table.key)).scalar() for agg_fn in (F.min, F.max)
    )
    keys_in_range = existing_df.select(table.key).where(
        col(table.key).between(min_key, max_key)
    )
    duplicate_keys = prefilter_by_keys(keys_in_range, new_keys, table.key).join(
        new_keys.distinct(), table.key, "left_semi"
    )
    duplicate_keys = materialize(duplicate_keys, "taken-keys").withColumn(
        "is_taken", lit(True)
    )
    joined_df = lookup(
        validated_df, duplicate_keys, [table.key], row_id="line_id", how="left"
    )
    reason = coalesce("reason", when(col("is_taken"), "duplicate_key"))
    return joined_df.withColumn("reason", reason).select(validated_df.columns)


def _count_outcomes(
    table: StarTable, df: DataFrame, file_name: Column, outcome: Column
) -> DataFrame:
    amount = col("freight_revenue_inr") if table is SHIPMENTS else lit(None)
    revenue = F.sum(when(outcome.isin("kept", "appended"), amount)).cast(MONEY_TOTAL)
    return df.groupBy(
        lit(table.name).alias("target"),
        file_name.cast("string").alias("file_name"),
        outcome.alias("outcome"),
    ).agg(count(lit(1)).alias("row_count"), revenue.alias("total_revenue"))


def run_star_append_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Append the CSV files in ``data_dir`` to a star schema and count outcomes per table and file.

    If ``output_dir`` has no star schema, it is initialised with a copy of the one in ``data_dir``.
    If ``staging_dir`` is set, shipments are read from the data stream_csv_folder_load staged there.
    """
    output = Output(spark, output_dir or create_scratch_folder(spark, "star"))
    if SHIPMENTS.name not in output:
        output.replace_all(vars(read_star(spark, data_dir)))
        output.publish()
    parsed_dfs = {}
    for table in DIMENSIONS if staging_dir else STAR_TABLES:
        with suppress(FileNotFoundError):
            parsed_dfs[table.name] = parse_lines(
                read_lines(spark, data_dir, table.name), table
            )
    if staging_dir:
        parser_cols = {"outcome": lit(OK), "line": to_csv(struct(*SHIPMENTS.columns))}
        parsed_dfs[SHIPMENTS.name] = (
            Output(spark, staging_dir).read("staging").withColumns(parser_cols)
        )
    if not parsed_dfs:
        raise FileNotFoundError(
            f"There is no CSV for any table of the star in {data_dir}."
        )
    return append_to_star(output, parsed_dfs, run_id or uuid4().hex)
