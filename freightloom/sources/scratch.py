"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from freightloom.sources.folders import Folder

_temp_root: ContextVar[str | None] = ContextVar("short_lived_root", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = _temp_root.get() or _get_checkpoint_dir(spark)
    return Folder(spark, root).create_temporary(f"freightloom-{label}")


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate."""
    with Folder(spark, _get_checkpoint_dir(spark)).temporary(
        "freightloom-batch"
    ) as root:
        token = _temp_root.set(root)
        try:
            yield
        finally:
            _temp_root.reset(token)


def materialize(
    rows: DataFrame, label: str, read_by: SparkSession | None = None
) -> DataFrame:
    """Write the rows to Parquet and read them back, in their own session or in ``read_by``.

    Unlike caching, this survives executor loss. Unlike ``checkpoint()``, it gives downstream steps
    column pruning and accurate size statistics for broadcast decisions.
    """
    spark = read_by or rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightloom-"))
    return sc.getCheckpointDir()
