"""Audit a loaded star schema. Row-level rules share one scan; foreign key checks share another."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from freightloom.functions import status
from freightloom.functions.arithmetic import hundredths, zero_if_null
from freightloom.functions.dates import arrival_date
from freightloom.operators import rules
from freightloom.operators.reshape import (
    evaluate_once,
    explode_records,
    union_all,
    union_with_source,
)
from freightloom.schemas import SHIPMENTS, STAR_TABLES, StarTable
from freightloom.sources.tables import StarSchema, read_star, read_table


def count_violations(df: DataFrame, violation_flags: Mapping[str, Column]) -> DataFrame:
    """Return one ``rule, checked_rows, violations`` row per rule, even for empty input."""
    counts = df.agg(
        count(lit(1)).alias("checked_rows"),
        array(*(count_if(condition) for condition in violation_flags.values())).alias(
            "violations"
        ),
    )
    report = (
        {
            "rule": rule,
            "checked_rows": col("checked_rows"),
            "violations": get("violations", i),
        }
        for i, rule in enumerate(violation_flags)
    )
    return counts.select(explode_records(report))


def audit_check_constraints(star: StarSchema) -> DataFrame:
    """Count the rows that violate each domain, range and delivery-date check."""
    return union_all(
        count_violations(getattr(star, table.name), violation_flags)
        for table in STAR_TABLES
        if (violation_flags := _build_check_violation_flags(table))
    )


def _build_check_violation_flags(table: StarTable) -> dict[str, Column]:
    return {name: ~check for name, check in rules.get_table_checks(table).items()}


def audit_foreign_keys(star: StarSchema) -> DataFrame:
    """Count orphaned rows and distinct missing values for each foreign key of the fact table.

    Foreign key values and dimension keys are unioned and aggregated together. This avoids shuffling
    shipment rows, and duplicate dimension keys do not cause shipments to be double-counted.
    """

    def build_key_record(
        fk_index: int, dimension: StarTable, column: str
    ) -> dict[str, Column | int]:
        is_date = dimension.schema[dimension.key].dataType == DateType()
        value = unix_date(column) if is_date else col(column)
        return {"reference": fk_index, "value": value.cast("long")}

    def select_dimension_keys(fk_index: int, dimension: StarTable) -> DataFrame:
        key_record = build_key_record(fk_index, dimension, dimension.key) | {"uses": 0}
        return getattr(star, dimension.name).select(explode_records([key_record]))

    def build_metrics(fk_index: int, column: str) -> Column:
        is_current_fk = col("reference") == fk_index
        is_missing = is_current_fk & col("is_missing")
        return struct(
            lit(column).alias("column_name"),
            zero_if_null(F.sum(when(is_current_fk, col("uses")))).alias("checked_rows"),
            zero_if_null(F.sum(when(is_missing, col("uses")))).alias("violations"),
            count_if(is_missing).alias("missing_values"),
        )

    foreign_keys = list(enumerate(rules.FOREIGN_KEYS.items()))
    fact_keys = explode_records(
        build_key_record(i, table, column) | {"uses": 1}
        for i, (column, table) in foreign_keys
    )
    all_keys = union_all(
        [
            star.shipments.select(fact_keys),
            *(select_dimension_keys(i, table) for i, (_, table) in foreign_keys),
        ]
    )
    key_usage = all_keys.where(isnotnull("value")).groupBy("reference", "value")
    key_usage = key_usage.agg(
        F.sum("uses").alias("uses"), (F.min("uses") > 0).alias("is_missing")
    )
    report = array(*(build_metrics(i, column) for i, (column, _) in foreign_keys))
    return key_usage.agg(report.alias("report")).select(inline("report"))


def build_derivation_violation_flags() -> dict[str, Column]:
    """Build flags marking derived shipment columns that are inconsistent with their inputs."""
    revenue = hundredths("freight_revenue_inr")
    cost = hundredths("operational_cost_inr")
    profit = hundredths("profit_inr")
    margin = hundredths("profit_margin_pct")
    # A stored margin has a rounding error of up to half a hundredth. Multiply both sides of the
    # comparison by revenue so that inexact division cannot affect borderline cases.
    margin_mismatch = F.abs(margin * revenue - profit * 10_000) * 2 > revenue
    flag_mismatch = ~col("on_time_flag").eqNullSafe(status.expected_on_time_flag())
    has_amounts = (col("shipment_value_inr") != 0) | (revenue != 0) | (cost != 0)
    return {
        "bad_profit": profit != revenue - cost,
        "bad_margin": when(status.has_revenue(), margin_mismatch).otherwise(
            margin != 0
        ),
        "bad_flag": status.has_status(*status.STATUSES) & flag_mismatch,
        "bad_delivery_date": coalesce(
            col("delivery_date") != arrival_date(), lit(False)
        ),
        "bad_cancellation": status.has_status(status.CANCELLED) & has_amounts,
    }


def audit_derived_columns(shipments: DataFrame) -> DataFrame:
    """Return shipments failing any ``build_derivation_violation_flags`` check, with all flags."""
    violation_flags = build_derivation_violation_flags()
    flagged_df = shipments.select("shipment_id", evaluate_once(**violation_flags))
    return flagged_df.where(rules.any_of(map(col, violation_flags)))


def audit_all_rules(star: StarSchema) -> DataFrame:
    """Return a report with one row per declared rule and derived column check.

    Includes key, not-null and length constraints, since none of them are enforced on a Parquet star
    schema written by another tool.
    """

    def audit_row_rules(table: StarTable) -> DataFrame:
        violation_flags = {
            **{f"{column}_required": isnull(column) for column in table.required},
            **{
                f"{column}_length": is_too_long
                for column, is_too_long in rules.build_length_violation_flags(
                    table
                ).items()
            },
            **_build_check_violation_flags(table),
            **(build_derivation_violation_flags() if table is SHIPMENTS else {}),
        }
        return count_violations(getattr(star, table.name), violation_flags)

    def audit_key_uniqueness(table: StarTable) -> DataFrame:
        key_counts = (
            getattr(star, table.name)
            .where(isnotnull(table.key))
            .groupBy(table.key)
            .count()
        )
        checked_rows = zero_if_null(F.sum("count"))
        return key_counts.agg(
            lit(f"{table.key}_unique").alias("rule"),
            checked_rows.alias("checked_rows"),
            (checked_rows - count(lit(1))).alias("violations"),
        )

    foreign_key_report = audit_foreign_keys(star).select(
        concat("column_name", lit("_exists")).alias("rule"),
        "checked_rows",
        "violations",
    )
    reports = {
        table.name: union_all([audit_key_uniqueness(table), audit_row_rules(table)])
        for table in STAR_TABLES
    }
    reports[SHIPMENTS.name] = union_all([reports[SHIPMENTS.name], foreign_key_report])
    return union_with_source(reports, "table_name")


def run_dq_check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the star schema's domain, range and delivery-date checks."""
    return audit_check_constraints(read_star(spark, data_dir))


def run_dq_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each of the fact table's four foreign keys."""
    return audit_foreign_keys(read_star(spark, data_dir))


def run_dq_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipments with inconsistent profit, margin, flag, delivery date or cancelled amounts."""
    return audit_derived_columns(read_table(spark, data_dir, "shipments"))


def run_dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single data quality report covering all of the star schema's rules."""
    return audit_all_rules(read_star(spark, data_dir))
