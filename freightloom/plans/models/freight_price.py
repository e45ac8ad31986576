"""Estimate effective rates per segment by regressing revenue on declared value and planned days."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from freightloom.functions.arithmetic import money_sum
from freightloom.functions.status import is_billed, has_revenue
from freightloom.functions.tallies import tallies
from freightloom.operators.views import build_customer_view
from freightloom.sources.tables import read_tables

_FIT_SCHEMA = "intercept double, value_rate double, day_rate double, r_squared double"


def fit_freight_price_model(shipments: DataFrame, customers: DataFrame) -> DataFrame:
    """Fit ordinary least squares per segment on billed shipments that have revenue.

    The fact table is aggregated to one row per segment of exact sums and sums of products. The fit
    is solved from that row with exact rational arithmetic, so detecting a singular system needs no
    tolerance. The fit is null when there is no unique solution.
    """
    value = col("shipment_value_inr")
    revenue = col("freight_revenue_inr")
    days = col("planned_transit_days")
    count = col("shipments")
    segments_df = customers.select("customer_id", "customer_segment")
    # Decimal products are costly. Planned days have low cardinality, so multiply them per group.
    partial_sums_df = (
        build_customer_view(shipments.where(is_billed() & has_revenue()), segments_df)
        .rows()
        .groupBy("customer_segment", days)
        .agg(
            *tallies("shipments"),
            money_sum(value).alias("value"),
            money_sum(revenue).alias("revenue"),
            _product_sum(value, value).alias("value_value"),
            _product_sum(value, revenue).alias("value_revenue"),
            _product_sum(revenue, revenue).alias("revenue_revenue"),
        )
    )
    terms = {
        name: col(name)
        for name in partial_sums_df.drop("customer_segment", days, count).columns
    }
    terms |= {
        "days": days * count,
        "days_days": days * days * count,
        "value_days": days * col("value"),
        "days_revenue": days * col("revenue"),
    }
    fit = _solve_least_squares(
        F.sum(count), {name: F.sum(term) for name, term in terms.items()}
    )
    return (
        partial_sums_df.groupBy("customer_segment")
        .agg(F.sum(count).alias("shipments"), fit.alias("fit"))
        .select("customer_segment", "shipments", "fit.*")
    )


def _product_sum(a: Column, b: Column) -> Column:
    return F.sum((a * b).cast("decimal(28,4)"))


def _solve_least_squares(row_count: Column, moments: Mapping[str, Column]) -> Column:
    @udf(_FIT_SCHEMA)
    def solve(count, **totals):
        means = {name: Fraction(total) / count for name, total in totals.items()}

        def covariance(a: str, b: str) -> Fraction:
            return means[f"{a}_{b}"] - means[a] * means[b]

        var_value, var_days, var_revenue = (
            covariance(x, x) for x in ("value", "days", "revenue")
        )
        cov_value_days = covariance("value", "days")
        determinant = var_value * var_days - cov_value_days**2
        if not determinant:
            return None
        cov_value_revenue = covariance("value", "revenue")
        cov_days_revenue = covariance("days", "revenue")
        value_rate = (
            cov_value_revenue * var_days - cov_days_revenue * cov_value_days
        ) / determinant
        day_rate = (
            cov_days_revenue * var_value - cov_value_revenue * cov_value_days
        ) / determinant
        intercept = (
            means["revenue"] - value_rate * means["value"] - day_rate * means["days"]
        )
        explained_variance = (
            value_rate * cov_value_revenue + day_rate * cov_days_revenue
        )
        r_squared = float(explained_variance / var_revenue) if var_revenue else None
        return float(intercept), float(value_rate), float(day_rate), r_squared

    return solve(row_count, **moments)


def run_freight_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's base price, rate per rupee of goods and rate per planned day."""
    return fit_freight_price_model(
        *read_tables(spark, data_dir, "shipments", "customers")
    )
