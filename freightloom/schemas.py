"""Schema definitions for the star schema tables, their raw inputs and the flat export."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAYS = DecimalType(5, 1)
MARGIN = DecimalType(5, 2)
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class StarTable:
    """A star schema table's types, maximum string lengths (in code points) and nullable columns."""

    name: str
    schema: StructType
    lengths: Mapping[str, int]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


WAREHOUSES = StarTable(
    "warehouses",
    _build_schema(
        warehouse_id=LongType(),
        warehouse_name=StringType(),
        region=StringType(),
        state=StringType(),
    ),
    lengths={"warehouse_name": 100, "region": 50, "state": 50},
)

CUSTOMERS = StarTable(
    "customers",
    _build_schema(
        customer_id=LongType(),
        customer_name=StringType(),
        customer_segment=StringType(),
        region=StringType(),
    ),
    lengths={"customer_name": 100, "customer_segment": 50, "region": 50},
)

DATE_DIM = StarTable(
    "date_dim",
    _build_schema(
        date=DateType(),
        year=IntegerType(),
        month=IntegerType(),
        month_name=StringType(),
        quarter=IntegerType(),
        day_of_week=StringType(),
    ),
    lengths={"month_name": 20, "day_of_week": 20},
)

SHIPMENTS = StarTable(
    "shipments",
    _build_schema(
        shipment_id=LongType(),
        shipment_date=DateType(),
        delivery_date=DateType(),
        warehouse_id=LongType(),
        customer_id=LongType(),
        planned_transit_days=DAYS,
        actual_transit_days=DAYS,
        delivery_status=StringType(),
        shipment_value_inr=MONEY,
        freight_revenue_inr=MONEY,
        operational_cost_inr=MONEY,
        profit_inr=MONEY,
        profit_margin_pct=MARGIN,
        on_time_flag=BooleanType(),
    ),
    lengths={"delivery_status": 20},
    optional=("delivery_date", "on_time_flag"),
)

DIMENSIONS = (WAREHOUSES, CUSTOMERS, DATE_DIM)
STAR_TABLES = (*DIMENSIONS, SHIPMENTS)

BOOKINGS = _build_schema(
    shipment_id=LongType(),
    shipment_date=DateType(),
    warehouse_id=LongType(),
    customer_id=LongType(),
    planned_days=DecimalType(5, 3),
    status_roll=DecimalType(4, 4),
    extra_days=DecimalType(5, 3),
    declared_value=DecimalType(11, 2),
    base_freight=DecimalType(11, 2),
    base_cost_ratio=DecimalType(4, 4),
    penalty_ratio=DecimalType(4, 4),
)

_ENVELOPE = _build_schema(
    feed_id=LongType(), changed_at=TimestampNTZType(), received_at=TimestampNTZType()
)
SHIPMENT_FEED = StructType([*_ENVELOPE, *SHIPMENTS.schema])
CUSTOMER_FEED = StructType([*_ENVELOPE, *CUSTOMERS.schema])

CSV_LINES = _build_schema(file_name=StringType(), line_no=LongType(), line=StringType())

_FLAT_ATTRIBUTES = _build_schema(
    warehouse_name=StringType(),
    warehouse_region=StringType(),
    state=StringType(),
    customer_name=StringType(),
    customer_segment=StringType(),
    customer_region=StringType(),
)
FLAT_FILE = StructType([*SHIPMENTS.schema, *_FLAT_ATTRIBUTES])

INPUT_SCHEMAS = {
    **{table.name: table.schema for table in STAR_TABLES},
    **{f"{table.name}_csv": CSV_LINES for table in STAR_TABLES},
    "express_shipments": SHIPMENTS.schema,
    "flat_file": FLAT_FILE,
    "bookings": BOOKINGS,
    "shipment_feed": SHIPMENT_FEED,
    "customer_feed": CUSTOMER_FEED,
}
