"""Denormalized views of shipments joined to their dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from freightloom.functions.dates import shipped_between
from freightloom.functions.tallies import tallies
from freightloom.operators.lookup import (
    fits_broadcast,
    flag_unknown,
    lookup,
    split_by_hot_keys,
)
from freightloom.operators.reshape import add_up, union_all
from freightloom.schemas import FLAT_FILE
from freightloom.sources.tables import (
    Period,
    StarSchema,
    has_table,
    read_shipments,
    read_table,
    read_tables,
)


@dataclass(frozen=True)
class ShipmentView:
    """Shipments joined to their dimensions, with the customer join deferred until it is needed.

    Only the customer dimension grows with the business, so only its join may shuffle the fact
    table. Deferring it lets ``totals`` pre-aggregate the facts. Data that is already denormalized,
    such as a stored flat file, is represented as a view without ``customers``.
    """

    facts: DataFrame
    customers: DataFrame | None = None

    def where(self, condition: Column) -> "ShipmentView":
        """Filter shipments by a condition, which must not reference customer attributes."""
        return replace(self, facts=self.facts.where(condition))

    def adding(self, *columns: Column) -> "ShipmentView":
        """Add named columns to group by, which must not reference customer attributes."""
        return replace(self, facts=self.facts.select("*", *columns))

    def rows(self) -> DataFrame:
        """Return one row per shipment, with all dimension attributes."""
        if self.customers is None:
            return self.facts
        return lookup(self.facts, self.customers, ["customer_id"], row_id="shipment_id")

    def per_customer(self, by: Sequence[str], *aggregates: Column) -> DataFrame:
        """Compute the aggregates for each customer and group.

        Aggregating before the customer join reduces even the largest customer to a few rows.
        """
        agg_df = self.facts.groupBy("customer_id", *self._own(by)).agg(*aggregates)
        return (
            agg_df
            if self.customers is None
            else agg_df.join(self._customers(by), "customer_id")
        )

    def totals(self, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Aggregate the measures for each group with shipments, or to one row if ``by`` is empty.

        Customers are broadcast if small enough. Otherwise the join is avoided if it would only
        filter, and runs after aggregation if that leaves few rows per customer. At a finer grain
        there would be about as many groups as shipments, so a salted join is cheaper.
        """
        fact_columns, df = self._own(by), self.facts
        if self.customers is not None:
            customers = self._customers(by)
            can_broadcast = fits_broadcast(customers)
            if not can_broadcast and len(fact_columns) == len(by):
                flagged_df = flag_unknown(
                    df, "customer_id", customers, row_id="shipment_id"
                )
                df = flagged_df.where(~col("unknown_customer_id"))
            elif not can_broadcast and len(fact_columns) <= 1:
                return add_up(self.per_customer(by, *tallies(*measures)), by, measures)
            else:
                df = lookup(df, customers, ["customer_id"], row_id="shipment_id")
        return df.groupBy(*by).agg(*tallies(*measures))

    def _own(self, by: Sequence[str]) -> list[str]:
        """Return the grouping columns that can vary between shipments of the same customer."""
        return [
            column
            for column in by
            if column in self.facts.columns and column != "customer_id"
        ]

    def _customers(self, by: Sequence[str]) -> DataFrame:
        attributes = [column for column in by if column not in self.facts.columns]
        return self.customers.select("customer_id", *attributes)


def select_warehouse_attributes(warehouses: DataFrame) -> DataFrame:
    """Return the warehouse dimension with the column names used in denormalized views."""
    return warehouses.withColumnRenamed("region", "warehouse_region")


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Return the customer dimension with the column names used in denormalized views."""
    return customers.withColumnRenamed("region", "customer_region")


def build_customer_view(shipments: DataFrame, customers: DataFrame) -> ShipmentView:
    """Build a view of the shipments that have a matching customer."""
    return ShipmentView(shipments, select_customer_attributes(customers))


def join_warehouses(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Inner join shipments to the warehouse dimension."""
    attributes_df = select_warehouse_attributes(warehouses)
    return lookup(shipments, attributes_df, ["warehouse_id"], row_id="shipment_id")


def join_ship_date(shipments: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Inner join shipments to the date dimension on ship date, using its stored attributes."""
    ship_dates_df = date_dim.select(
        col("date").alias("shipment_date"),
        col("year").alias("ship_year"),
        col("month").alias("ship_month_num"),
        col("month_name").alias("ship_month_name"),
        col("quarter").alias("ship_quarter"),
        col("day_of_week").alias("ship_weekday"),
    )
    return lookup(shipments, ship_dates_df, ["shipment_date"], row_id="shipment_id")


def build_flat_view(
    shipments: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> ShipmentView:
    """Build the dashboard view of shipments that have a matching warehouse and customer."""
    return build_customer_view(join_warehouses(shipments, warehouses), customers)


def build_flat_table(
    shipments: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the rows of ``build_flat_view`` in the flat file's column order.

    Customers are joined first to keep the warehouse string columns out of any resulting shuffle.
    """
    joined_df = join_warehouses(
        build_customer_view(shipments, customers).rows(), warehouses
    )
    return joined_df.select(FLAT_FILE.fieldNames())


def build_flat_export(
    shipments: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the flat table for a full export, without shuffling shipments for hot customer keys."""
    splits = split_by_hot_keys(shipments, customers, "customer_id")
    return union_all(
        build_flat_table(fact_df, warehouses, dim_df) for fact_df, dim_df in splits
    )


def read_flat_view(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> ShipmentView:
    """Read the flat view from the star schema, or from the flat file if there is no fact table."""
    if has_table(spark, data_dir, "shipments"):
        dimensions = read_tables(spark, data_dir, "warehouses", "customers")
        return build_flat_view(read_shipments(spark, data_dir, period), *dimensions)
    view = ShipmentView(read_table(spark, data_dir, "flat_file"))
    return view.where(shipped_between(*period)) if period else view


def build_detail_view(star: StarSchema) -> ShipmentView:
    """Build the KPI report view: the flat view inner joined to the date dimension on ship date."""
    return build_flat_view(
        join_ship_date(star.shipments, star.date_dim), star.warehouses, star.customers
    )


def latest_ship_date(shipments: DataFrame, days_back: int = 0) -> Column:
    """Return the latest ship date minus ``days_back`` as a scalar subquery over one column."""
    return shipments.agg(date_sub(F.max("shipment_date"), days_back)).scalar()
