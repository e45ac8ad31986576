"""Locate and read input tables.

A table in ``data_dir`` is either ``<name>.parquet`` or a table published there by a job, so one
job's output folder can be the next job's input. ``data_dir`` may also be a comma-separated list of
folders; each table is then read from the first folder that contains it.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightloom.functions.dates import shipped_between
from freightloom.schemas import DIMENSIONS, INPUT_SCHEMAS
from freightloom.sources.folders import Folder
from freightloom.sources.outputs import Output

# Streams process a backlog in micro-batches of this many files, saving progress after each.
FILES_PER_BATCH = 1000

# An inclusive (start, end) range of ship dates.
Period = tuple[date, date]

# Matches the name of a monthly shipments partition.
_MONTH = re.compile(r"\d{4}-\d{2}-01")


@dataclass(frozen=True)
class StarSchema:
    """The shipments fact table and its three dimension tables."""

    warehouses: DataFrame
    customers: DataFrame
    date_dim: DataFrame
    shipments: DataFrame


def resolve_table_source(
    spark: SparkSession, data_dir: str, name: str, *candidates: str
) -> Output | str:
    """Return the first existing candidate path, or else the ``Output`` containing the table."""
    for path in str(data_dir).split(","):
        folder = Folder(spark, path)
        if entry := next(filter(folder.has, candidates), None):
            return folder / entry
        if name in (output := Output(spark, path)):
            return output
    raise FileNotFoundError(f"There is no table {name} in {data_dir}.")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    try:
        resolve_table_source(spark, data_dir, name, f"{name}.parquet")
    except FileNotFoundError:
        return False
    return True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Files that arrive later do not change the result."""
    schema = INPUT_SCHEMAS[name]
    source = resolve_table_source(spark, data_dir, name, f"{name}.parquet")
    if isinstance(source, str):
        return spark.read.schema(schema).parquet(source)
    return source.read(name).select(schema.names)


def read_shipments(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read shipments, optionally filtered to a ship date range, pruning any monthly partitions."""
    if period is None:
        return read_table(spark, data_dir, "shipments")
    start, end = period
    source = resolve_table_source(spark, data_dir, "shipments", "shipments.parquet")
    if isinstance(source, str):
        return read_table(spark, data_dir, "shipments").where(
            shipped_between(start, end)
        )
    lower_bound = start.replace(day=1).isoformat()
    upper_bound = end.isoformat()
    partitions = source.folders("shipments")
    selected_partitions = [
        p
        for p in partitions
        if not _MONTH.fullmatch(p) or lower_bound <= p <= upper_bound
    ]
    rows = source.read("shipments", selected_partitions).select(
        INPUT_SCHEMAS["shipments"].names
    )
    return rows.where(shipped_between(start, end))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three dimension tables, keyed by table name."""
    return {table.name: read_table(spark, data_dir, table.name) for table in DIMENSIONS}


def read_star(
    spark: SparkSession, data_dir: str, fact: str = "shipments"
) -> StarSchema:
    """Read the four star schema tables, using ``fact`` as the fact table."""
    shipments = read_table(spark, data_dir, fact)
    return StarSchema(shipments=shipments, **read_dimensions(spark, data_dir))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving files from ``<name>.parquet``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(
        to_stream_glob(resolve_table_source(spark, data_dir, name, f"{name}.parquet"))
    )


def to_stream_glob(source: Output | str) -> str:
    """Convert a table path to a glob for a streaming read.

    A plain streaming path must be a folder, whereas a glob can also match a single file.
    """
    if isinstance(source, Output):
        raise ValueError(
            "A published table is replaced as a whole and cannot be read as a stream."
        )
    folder, _, entry = source.rpartition("/")
    return f"{folder}/{{{entry}}}"
