"""Forecast daily shipment volume per warehouse over a four-week horizon.

A warehouse's own history sets only its level, the trailing four-week mean. Seasonality is pooled
across all warehouses to reduce noise: the past year's day-of-week factor, multiplied by the ratio
of each forecast week to the four-week level window, both measured one year earlier.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, lit, posexplode

from freightloom.functions.arithmetic import zero_if_null
from freightloom.functions.dates import date_literal, shipped_between
from freightloom.plans.warehouses.daily import aggregate_daily_metrics
from freightloom.sources.tables import read_tables

HORIZON_DAYS = 28
LEVEL_DAYS = 28
# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
YEAR_DAYS = 364
# Added to each ratio's numerator and denominator, so that sparse history gives a flat forecast.
SHRINKAGE_SHIPMENTS = 50


def forecast_volume(
    shipments: DataFrame, warehouses: DataFrame, start: date
) -> DataFrame:
    """Forecast each warehouse's daily volume from ``start``, using only earlier shipments."""
    start_col = date_literal(start)
    history_df = shipments.where(col("shipment_date") < start_col)

    def get_recent_shipments(days: int) -> DataFrame:
        return history_df.where(col("shipment_date") >= date_sub(start_col, days))

    by_day_offset = get_recent_shipments(YEAR_DAYS + LEVEL_DAYS).groupBy(
        datediff("shipment_date", start_col)
    )
    seasonal_factors = _estimate_seasonal_factors(
        Counter(dict(by_day_offset.count().collect()))
    )
    level = zero_if_null("count") / LEVEL_DAYS
    return (
        warehouses.join(
            get_recent_shipments(LEVEL_DAYS).groupBy("warehouse_id").count(),
            "warehouse_id",
            "left",
        )
        .select(
            "warehouse_id",
            "count",
            posexplode(lit(seasonal_factors)).alias("day", "factor"),
        )
        .select(
            "warehouse_id",
            date_add(start_col, col("day")).alias("date"),
            (level * col("factor")).alias("forecast_shipments"),
        )
    )


def _estimate_seasonal_factors(daily_volume: Counter[int]) -> list[float]:
    """Return each forecast day's multiplier on the level. Days are offsets from the start date."""

    def sum_volume(days: Iterable[int]) -> int:
        return sum(daily_volume[day] for day in days)

    def compute_factor(days: range, baseline_days: range) -> float:
        expected_volume = sum_volume(baseline_days) * len(days) / len(baseline_days)
        return (sum_volume(days) + SHRINKAGE_SHIPMENTS) / (
            expected_volume + SHRINKAGE_SHIPMENTS
        )

    prior_year_window = range(-YEAR_DAYS - LEVEL_DAYS, -YEAR_DAYS)
    has_prior_year = sum_volume(prior_year_window[:7]) > 0
    seasonal_factors = []
    for day in range(HORIZON_DAYS):
        weekday_factor = compute_factor(
            range(day % 7 - YEAR_DAYS, 0, 7), range(-YEAR_DAYS, 0)
        )
        week_start = day - day % 7 - YEAR_DAYS
        week_factor = (
            compute_factor(range(week_start, week_start + 7), prior_year_window)
            if has_prior_year
            else 1
        )
        seasonal_factors.append(weekday_factor * week_factor)
    return seasonal_factors


def backtest_forecast(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return forecast and actual volume for the last four weeks of the data."""
    end = shipments.agg(F.max("shipment_date")).first()[0]
    if end is None:
        # There are no shipments to backtest, so use an arbitrary date to build an empty result.
        end, warehouses = date.max, warehouses.limit(0)
    start = end - timedelta(days=HORIZON_DAYS - 1)
    actuals_df = aggregate_daily_metrics(
        shipments.where(shipped_between(start, end)), "shipments"
    )
    return (
        forecast_volume(shipments, warehouses, start)
        .join(actuals_df, ["warehouse_id", "date"], "left")
        .select(
            "warehouse_id",
            "date",
            zero_if_null("shipments").alias("actual_shipments"),
            "forecast_shipments",
        )
    )


def run_warehouse_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's forecast and actual daily volume over the last four weeks."""
    return backtest_forecast(*read_tables(spark, data_dir, "shipments", "warehouses"))
