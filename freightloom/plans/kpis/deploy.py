"""Deployment job: persist the star schema, detail view and both procedures in the catalog."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightloom.plans.kpis.detail import DETAIL_VIEW
from freightloom.plans.kpis.procedures import DEFAULT_PERIOD, SQL_FUNCTIONS
from freightloom.schemas import DIMENSIONS, STAR_TABLES, StarTable
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import StarSchema, read_star

_DETAIL_QUERY = """
SELECT shipment_id, shipment_date,
       days.year AS ship_year, days.month AS ship_month_num,
       days.month_name AS ship_month_name, days.quarter AS ship_quarter,
       delivery_date,
       warehouse_name, warehouses.region AS warehouse_region,
       customer_name, customer_segment, customers.region AS customer_region,
       planned_transit_days, actual_transit_days, delivery_status,
       shipment_value_inr, freight_revenue_inr, operational_cost_inr, profit_inr,
       profit_margin_pct, on_time_flag
FROM {namespace}.shipments
JOIN {namespace}.customers USING (customer_id)
JOIN {namespace}.warehouses USING (warehouse_id)
JOIN {namespace}.date_dim AS days ON days.date = shipment_date
"""


def deploy_star(star: StarSchema, namespace: str) -> None:
    """Create or update the tables, view and procedures in a namespace of the session's catalog.

    All tables are written to new directories under the namespace location before any table location
    is updated, dimensions first. Old directories are retained for in-flight queries. The view and
    procedures reference the tables by name, so they reflect later loads.
    """
    spark = star.shipments.sparkSession
    quoted_ns = _quote_identifier(namespace)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted_ns}")
    load_dir = f"{spark.catalog.getDatabase(quoted_ns).locationUri}/load-{uuid4().hex}"

    def write_table(table: StarTable) -> None:
        getattr(star, table.name).to(table.schema).write.parquet(
            f"{load_dir}/{table.name}"
        )

    run_in_parallel(spark, *(partial(write_table, table) for table in STAR_TABLES))
    for table in STAR_TABLES:
        name = f"{quoted_ns}.{table.name}"
        columns_ddl = table.schema.toDDL()
        location = "LOCATION '{}/{}'".format(load_dir.replace("'", r"\'"), table.name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {location}"
        )
        spark.sql(f"ALTER TABLE {name} SET {location}")
    view = f"{quoted_ns}.{DETAIL_VIEW}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {_DETAIL_QUERY.format(namespace=quoted_ns)}"
    )
    for name, definition in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {quoted_ns}.{name}{definition.format(view=view)}"
        )


def describe_deployment(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the row count, shipment count and revenue of each deployed object, using only SQL.

    Switches the session to ``namespace``, as Spark resolves table functions only in the current one.
    """
    spark.sql(f"USE {_quote_identifier(namespace)}")
    period = ", ".join(f"DATE '{day}'" for day in DEFAULT_PERIOD)
    detail_aggs = "count(*)", "coalesce(sum(freight_revenue_inr), 0)"

    def build_summary_aggs(count_column: str) -> tuple[str, str]:
        return f"coalesce(sum({count_column}), 0)", "coalesce(sum(total_revenue), 0)"

    objects = [
        *((table.name, "table", "", ("NULL", "NULL")) for table in DIMENSIONS),
        ("shipments", "table", "", detail_aggs),
        (DETAIL_VIEW, "view", "", detail_aggs),
        (
            "warehouse_period_summary",
            "procedure",
            f"({period})",
            build_summary_aggs("total_shipments"),
        ),
        (
            "delivery_status_summary",
            "procedure",
            "()",
            build_summary_aggs("shipment_count"),
        ),
    ]
    queries = (
        f"""SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count,
                   CAST({shipments} AS BIGINT) AS shipments,
                   CAST({revenue} AS DECIMAL(22, 2)) AS total_revenue
            FROM {name}{arguments}"""
        for name, kind, arguments, (shipments, revenue) in objects
    )
    return spark.sql(" UNION ALL ".join(queries))


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def run_star_catalog_deploy(
    spark: SparkSession, data_dir: str, namespace: str = "freightloom"
) -> DataFrame:
    """Deploy the tables, view and procedures to the catalog, then query them from a new session."""
    deploy_star(read_star(spark, data_dir), namespace)
    return materialize(
        describe_deployment(spark.newSession(), namespace), "objects", read_by=spark
    )
