"""Builders for small test tables. Each row is valid unless the test overrides its values."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from freightloom.schemas import INPUT_SCHEMAS
from freightloom.sources.tables import StarSchema

_CONVERSIONS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}
_COLUMN_ALIASES = {
    "day": "shipment_date",
    "warehouse": "warehouse_id",
    "customer": "customer_id",
    "planned": "planned_transit_days",
    "actual": "actual_transit_days",
    "value": "shipment_value_inr",
    "revenue": "freight_revenue_inr",
    "cost": "operational_cost_inr",
    "profit": "profit_inr",
    "margin": "profit_margin_pct",
    "flag": "on_time_flag",
}


def warehouse(number=1, name=None, region="South", state="Ormesh") -> dict:
    name = f"Hub {number}" if name is None else name
    return {
        "warehouse_id": number,
        "warehouse_name": name,
        "region": region,
        "state": state,
    }


def customer(number=1, name=None, segment="Retail", region="South") -> dict:
    return {
        "customer_id": number,
        "customer_name": f"Shop {number}" if name is None else name,
        "customer_segment": segment,
        "region": region,
    }


def calendar_day(day) -> dict:
    day = date.fromisoformat(str(day))
    return {
        "date": day,
        "year": day.year,
        "month": day.month,
        "month_name": f"{day:%b-%Y}",
        "quarter": (day.month + 2) // 3,
        "day_of_week": f"{day:%A}",
    }


def make_shipment(number, status="Delivered", **overrides) -> dict:
    row = {
        "shipment_id": number,
        "day": "2026-03-02",
        "delivery_date": (
            None if status in ("In Transit", "Cancelled") else "2026-03-05"
        ),
        "warehouse": 1,
        "customer": 1,
        "planned": "3.0",
        "actual": "3.0",
        "delivery_status": status,
        "value": "1000.00",
        "revenue": "100.00",
        "cost": "75.00",
        "profit": "25.00",
        "margin": "25.00",
        "flag": None if status == "In Transit" else status == "Delivered",
    }
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (row | overrides).items()
    }


def make_message(feed_id, changed_at, row, received_at=None) -> dict:
    envelope = {"changed_at": changed_at, "received_at": received_at or changed_at}
    return {"feed_id": feed_id, **envelope, **row}


def make_booking(number, **overrides) -> dict:
    return {
        "shipment_id": number,
        "shipment_date": "2026-06-01",
        "warehouse_id": 1,
        "customer_id": 1,
        "planned_days": "3.000",
        "status_roll": "0.5000",
        "extra_days": "2.000",
        "declared_value": "1000.00",
        "base_freight": "70.00",
        "base_cost_ratio": "0.6000",
        "penalty_ratio": "0.1000",
    } | overrides


def csv_text(rows: list[dict], columns: Iterable[str] | None = None) -> list[str]:
    """Return a CSV header and one line per row. Values are not quoted or escaped."""

    def format_field(value) -> str:
        return (
            ""
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    columns = list(columns or rows[0])
    return [
        ",".join(columns),
        *(",".join(format_field(row[name]) for name in columns) for row in rows),
    ]


def numbered_lines(file_name: str, lines: Iterable[str], first: int = 1) -> list[dict]:
    numbered = enumerate(lines, start=first)
    return [
        {"file_name": file_name, "line_no": n, "line": line} for n, line in numbered
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = INPUT_SCHEMAS[name]

    def cast_value(column, value):
        convert = _CONVERSIONS.get(type(schema[column].dataType))
        return convert(str(value)) if convert and value is not None else value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_star_schema(
    spark: SparkSession, shipments: list[dict], **dimensions: list[dict]
) -> StarSchema:
    """Build a star schema, generating any omitted dimension from the shipments' foreign keys."""

    def get_keys(*columns: str) -> set:
        return {row[column] for row in shipments for column in columns} - {None}

    tables = {
        "shipments": shipments,
        "warehouses": map(warehouse, get_keys("warehouse_id")),
        "customers": map(customer, get_keys("customer_id")),
        "date_dim": map(
            calendar_day, {str(d) for d in get_keys("shipment_date", "delivery_date")}
        ),
    }
    return StarSchema(
        **{
            name: make_dataframe(spark, name, rows)
            for name, rows in (tables | dimensions).items()
        }
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_input_file(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to an input table, so a stream never reads a partial file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_upload")
    (table_dir / "_upload").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, with dates, timestamps and decimals as strings for easy comparison."""
    return [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in rows.select(*columns or "*").collect()
    ]
