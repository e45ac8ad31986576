"""Detect shipment margin outliers per warehouse using iterative sigma clipping."""

from collections import deque
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freightloom.functions.arithmetic import hundredths
from freightloom.functions.status import is_billed, has_revenue
from freightloom.operators.lookup import lookup
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_table

# A margin more than this many standard deviations from the mean is an outlier.
SIGMA_THRESHOLD = 3

_SIGMA_CLIP_COLUMNS = ("warehouse_id", "hundredths", "removed_in_round")


def detect_margin_outliers(
    shipments: DataFrame, sigma_threshold: int = SIGMA_THRESHOLD
) -> DataFrame:
    """Return billed shipments with outlier margins and the iteration that flagged each one.

    Extreme margins inflate the standard deviation and mask smaller outliers, so clipping repeats
    until convergence. It runs on per-warehouse histograms, which the margin's data type limits to
    200,000 bins, so the fact table is scanned twice regardless of the number of iterations.
    """

    def sigma_clip(histogram: pa.Table) -> pa.Table:
        """Clip using integer arithmetic, so a margin exactly at the threshold is not flagged."""
        columns = histogram.sort_by("hundredths").to_pydict()
        bins = deque(zip(columns["hundredths"], columns["count"]))
        warehouse_id = columns["warehouse_id"][0]
        clipped = []
        for iteration in count(1):
            size, total, sum_squares = (
                sum(n * x**power for x, n in bins) for power in range(3)
            )
            limit = sigma_threshold**2 * (size * sum_squares - total**2)
            previous_count = len(clipped)
            for end, pop_bin in ((0, bins.popleft), (-1, bins.pop)):
                while (size * bins[end][0] - total) ** 2 > limit:
                    clipped.append(
                        dict(
                            zip(
                                _SIGMA_CLIP_COLUMNS,
                                (warehouse_id, pop_bin()[0], iteration),
                            )
                        )
                    )
            if len(clipped) == previous_count:
                break
        return pa.Table.from_pylist(
            clipped, pa.schema(dict.fromkeys(_SIGMA_CLIP_COLUMNS, pa.int64()))
        )

    keys = ["warehouse_id", "hundredths"]
    margin = hundredths("profit_margin_pct")
    billed_df = shipments.where(is_billed() & has_revenue()).withColumn(
        "hundredths", margin
    )
    histograms = billed_df.groupBy(keys).count().groupBy("warehouse_id")
    outliers = histograms.applyInArrow(
        sigma_clip, ", ".join(f"{name} long" for name in _SIGMA_CLIP_COLUMNS)
    )
    return lookup(
        billed_df, materialize(outliers, "outliers"), keys, row_id="shipment_id"
    ).select(
        "shipment_id",
        "warehouse_id",
        "profit_margin_pct",
        col("removed_in_round").cast("int"),
    )


def run_margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipments whose margins are outliers for their warehouse."""
    return detect_margin_outliers(read_table(spark, data_dir, "shipments"))
