"""A weighted sample of the fact table that is small enough for a desktop dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, sqrt, xxhash64

from freightloom.functions.arithmetic import ratio, zero_if_null
from freightloom.functions.tallies import tallies
from freightloom.operators.lookup import lookup
from freightloom.operators.sliced_window import SlicedWindow
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import materialize, create_scratch_folder
from freightloom.sources.tables import read_table

STRATUM_COLUMNS = ["warehouse_id", "delivery_status"]
# Oversample each stratum by this many standard deviations when selecting candidate rows.
SHORTLIST_MARGIN = 6.0

_COLUMNS = (
    "shipment_id",
    *STRATUM_COLUMNS,
    "customer_id",
    "shipment_date",
    "freight_revenue_inr",
    "profit_inr",
)


def build_stratified_sample(
    shipments: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of exactly ``ceil(n / one_in)`` shipments per warehouse and status.

    Rows with the lowest hash of the shipment ID are selected, so sampling is uniform and
    deterministic. Candidates are prefiltered by hash to avoid sorting the whole fact table.
    """
    sample_size = call_function("div", col("shipments") + one_in - 1, lit(one_in))
    stratum_counts = shipments.groupBy(STRATUM_COLUMNS).agg(*tallies("shipments"))
    strata = materialize(stratum_counts.withColumn("quota", sample_size), "strata")
    sample_key = xxhash64(lit(seed), "shipment_id") / 2.0**64 + 0.5
    population = lookup(
        shipments.select(*_COLUMNS), strata, STRATUM_COLUMNS, row_id="shipment_id"
    )
    candidates = _filter_sample_candidates(
        population.withColumn("ticket", sample_key), strata
    )
    return (
        SlicedWindow(candidates, keys=STRATUM_COLUMNS, order=["ticket", "shipment_id"])
        .running_sums(candidates, place=lit(1))
        .where(col("place") <= col("quota"))
        .select(*_COLUMNS, ratio("shipments", "quota").alias("weight"))
    )


def _filter_sample_candidates(population: DataFrame, strata: DataFrame) -> DataFrame:
    """Filter rows by a hash threshold, raising it in the rare case that a stratum has too few."""
    sample_size = col("quota")
    margin = SHORTLIST_MARGIN
    while True:
        threshold = (sample_size + margin * (sqrt(sample_size) + 3)) / col("shipments")
        candidates = materialize(
            population.where(col("ticket") <= threshold), "shortlist"
        )
        counts = strata.join(
            candidates.groupBy(STRATUM_COLUMNS).count(), STRATUM_COLUMNS, "left"
        )
        if counts.where(zero_if_null("count") < sample_size).isEmpty():
            return candidates
        margin *= 4


def publish_extract(
    shipments: DataFrame, output_dir: str, one_in: int = 100
) -> DataFrame:
    """Publish the sample as the ``extract`` table and return it."""
    output = Output(shipments.sparkSession, output_dir)
    output.replace("extract", build_stratified_sample(shipments, one_in))
    output.publish()
    return output.read("extract")


def run_sampled_dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, one_in: int = 100
) -> DataFrame:
    """Publish a weighted shipment sample (1% by default), stratified by warehouse and status."""
    shipments = read_table(spark, data_dir, "shipments")
    return publish_extract(
        shipments, output_dir or create_scratch_folder(spark, "extract"), one_in
    )
