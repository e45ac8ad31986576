"""Customer rankings and scores based on billed shipments.

Global rankings operate on distinct values and their counts. A value shared by millions of
customers becomes a single row, and ``SlicedWindow`` distributes the rest across the cluster.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    collect_list,
    count,
    datediff,
    desc,
    lit,
    struct,
)

from freightloom.functions.arithmetic import cast_money_total, percent, zero_if_null
from freightloom.functions.status import is_billed
from freightloom.functions.tallies import tallies
from freightloom.operators.lookup import lookup
from freightloom.operators.reshape import explode_records
from freightloom.operators.sliced_window import SlicedWindow
from freightloom.operators.views import build_flat_view, latest_ship_date
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_tables

SCORE_LEVELS = 5


def rank_customers_by_profit(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rank all customers by profit, with cumulative profit through each rank, including ties."""
    billed_profits = (
        shipments.where(is_billed())
        .groupBy("customer_id")
        .agg(*tallies("total_profit"))
    )
    all_customers = customers.join(billed_profits, "customer_id", "left").select(
        "customer_id", zero_if_null("total_profit").alias("total_profit")
    )
    profits = materialize(all_customers, "profits")

    def with_descending_sort_key(df: DataFrame) -> DataFrame:
        return df.withColumn("loss", -col("total_profit"))

    profit_groups = profits.groupBy("total_profit").agg(
        count(lit(1)).alias("tied"), F.sum("total_profit").alias("profit")
    )
    running_totals = SlicedWindow(
        with_descending_sort_key(profits), keys=[], order=["loss"]
    ).running_sums(
        with_descending_sort_key(profit_groups),
        at_or_above=col("tied"),
        cumulative_profit=col("profit"),
    )
    grand_total = profits.agg(F.sum("total_profit")).scalar()
    ranks = running_totals.select(
        "total_profit",
        (col("at_or_above") - col("tied") + 1).alias("rnk"),
        cast_money_total("cumulative_profit").alias("cumulative_profit"),
        percent("cumulative_profit", grand_total).alias("cumulative_pct"),
    )
    ranked = lookup(profits, ranks, ["total_profit"], row_id="customer_id")
    return ranked.select("customer_id", *ranks.columns)


def top_customers_per_warehouse(
    shipments: DataFrame, warehouses: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by profit per warehouse, grouped by ID and including ties.

    Spark pushes the rank limit below the shuffle, so each task emits only its top-ranked rows.
    """
    billed = build_flat_view(shipments, warehouses, customers).where(is_billed())
    group_keys = ["warehouse_id", "customer_id", "customer_name"]
    rank = F.rank().over(
        Window.partitionBy("warehouse_id").orderBy(desc("total_profit"))
    )
    return (
        billed.totals(group_keys, ["shipments", "total_profit"])
        .withColumn("rnk", rank)
        .where(col("rnk") <= top_n)
        .withColumn("rnk", col("rnk").cast("long"))
    )


def compute_customer_rfm(
    customers: DataFrame, shipments: DataFrame, condition: Column
) -> DataFrame:
    """Compute recency, frequency and revenue per customer for shipments matching ``condition``."""
    return (
        shipments.where(condition)
        .groupBy("customer_id")
        .agg(
            F.max("shipment_date").alias("last"), *tallies("shipments", "total_revenue")
        )
        .join(customers, "customer_id", "left_semi")
        .select(
            "customer_id",
            datediff(latest_ship_date(shipments), "last").alias("recency_days"),
            "shipments",
            "total_revenue",
        )
    )


def customer_rfm_scores(customers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and revenue from 1 to 5 by quintile.

    Equal values get equal scores. The exact lower bound of each score is computed first, giving
    at most fifteen thresholds, so the customer rows never need to be sorted.
    """
    rfm = materialize(compute_customer_rfm(customers, shipments, is_billed()), "habits")
    metrics = {
        "recency_score": cast_money_total(-col("recency_days")),
        "frequency_score": cast_money_total("shipments"),
        "revenue_score": col("total_revenue"),
    }
    metric_values = rfm.select(
        explode_records({"score": name, "merit": metrics[name]} for name in metrics)
    )
    cumulative_counts = SlicedWindow(
        metric_values, keys=["score"], order=["merit"]
    ).running_sums(
        metric_values.groupBy("score", "merit").count(), at_or_below=col("count")
    )
    count_below = col("at_or_below") - col("count")
    customer_count = rfm.agg(count(lit(1))).scalar()
    thresholds = (
        cumulative_counts.withColumn(
            "level",
            1 + call_function("div", SCORE_LEVELS * count_below, customer_count),
        )
        .groupBy("score", "level")
        .agg(F.min("merit").alias("merit"))
        .agg(collect_list(struct("score", "level", "merit")))
        .scalar()
    )

    def build_score_column(name: str) -> Column:
        thresholds_met = F.filter(
            "thresholds", lambda t: (t.score == name) & (t.merit <= metrics[name])
        )
        return array_max(thresholds_met.level).cast("int").alias(name)

    return rfm.withColumn("thresholds", thresholds).select(
        *rfm.columns, *map(build_score_column, metrics)
    )


def run_customer_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by profit, with the cumulative share of the total."""
    return rank_customers_by_profit(
        *read_tables(spark, data_dir, "customers", "shipments")
    )


def run_top_customers_per_warehouse(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List each warehouse's top ten customers by profit, including ties."""
    tables = read_tables(spark, data_dir, "shipments", "warehouses", "customers")
    return top_customers_per_warehouse(*tables, places)


def run_customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and revenue from 1 to 5."""
    return customer_rfm_scores(*read_tables(spark, data_dir, "customers", "shipments"))
