"""Read incoming CSV files as numbered lines: ``file_name``, ``line_no`` (1-based) and ``line``.

An input folder can provide a table's CSV as ``<table>.csv``, as files under ``<table>/``, as a
published export, or as the pre-numbered archive ``<table>_csv.parquet``. Line numbers let a
load identify every line it rejects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from freightloom.operators.lookup import lookup
from freightloom.schemas import STAR_TABLES
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import (
    FILES_PER_BATCH,
    to_stream_glob,
    resolve_table_source,
    read_table,
    stream_table,
)

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's CSV from an input folder as numbered lines."""
    source = _locate_csv(spark, data_dir, table)
    if isinstance(source, Output):
        if not source.is_csv(table):
            raise ValueError(
                f"{table} in {data_dir} is a typed table already, not CSV."
            )
        return read_file_lines(spark, *source.folders(table).values())
    if source.endswith(".parquet"):
        return read_table(spark, data_dir, f"{table}_csv")
    return read_file_lines(spark, source)


def read_star_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four star schema tables as numbered lines, keyed by table name."""
    names = [table.name for table in STAR_TABLES]
    reads = (partial(read_lines, spark, data_dir, name) for name in names)
    return dict(zip(names, run_in_parallel(spark, *reads)))


def read_file_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given CSV files or folders as numbered lines."""
    return with_line_numbers(
        _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(list(paths)))
    )


def stream_lines(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's CSV as whole files. Apply ``with_line_numbers`` to each micro-batch."""
    source = _locate_csv(spark, data_dir, table)
    source_glob = to_stream_glob(source)
    if source.endswith(".parquet"):
        # One CSV file's lines may span several Parquet files, so read them all in one batch.
        return stream_table(spark, data_dir, f"{table}_csv", files_per_batch=None)
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _with_file_metadata(reader.text(source_glob))


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` if missing, without sorting a file or moving it to a single partition.

    Large files are read in blocks. A line's number is its position within its block plus the line
    count of the file's preceding blocks. Positions are materialized first, so task retries cannot
    change them.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    indexed_df = materialize(
        lines_df.withColumn("place", monotonically_increasing_id()), "lines"
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = cumulative_lines - col("lines") - col("first_place") + 1
    block_offsets = (
        indexed_df.groupBy("file_name", "block")
        .agg(count(lit(1)).alias("lines"), F.min("place").alias("first_place"))
        .select("file_name", "block", offset.alias("shift"))
    )
    joined_df = lookup(
        indexed_df,
        materialize(block_offsets, "blocks"),
        ["file_name", "block"],
        row_id="place",
    )
    return joined_df.select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _locate_csv(spark: SparkSession, data_dir: str, table: str) -> Output | str:
    return resolve_table_source(
        spark, data_dir, table, f"{table}_csv.parquet", table, f"{table}.csv"
    )
