"""Driver analysis for a period-over-period drop in the on-time rate.

The drop is decomposed exactly across *cells*, the finest-grained combinations of warehouse, lane,
segment and weekday. A cell's contribution is the decrease in its lift over the previous period's
overall rate, which captures both worse performance and a mix shift towards weak cells. A *slice*
fixes a subset of the four attributes. Each cell is attributed to the containing slice with the most
statistically significant loss, so attributions are disjoint and their shares are additive.

Some windows are unpartitioned. They run only on cells, whose count does not grow with the fact table.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    trunc,
    when,
    year,
)

from freightloom.functions.arithmetic import percent, ratio
from freightloom.functions.dates import ship_month
from freightloom.operators.reshape import add_up, explode_records
from freightloom.operators.views import ShipmentView, build_detail_view
from freightloom.sources.tables import read_star

ATTRIBUTES = ("warehouse_name", "lane", "customer_segment", "ship_weekday")

_COUNT_COLUMNS = ("rated_before", "on_time_before", "rated", "on_time")


def find_steepest_drop(detail: ShipmentView, months: int = 1) -> date | None:
    """Return the start of the period with the most significant on-time rate drop, or None."""
    counts = detail.adding(ship_month()).totals(["ship_month"], ["rated", "on_time"])
    month_window = Window.orderBy(year("ship_month") * 12 + F.month("ship_month"))
    frames = month_window.rangeBetween(-months, -1), month_window.rangeBetween(
        0, months - 1
    )
    old_rate, new_rate = (
        ratio(F.sum("on_time").over(frame), F.sum("rated").over(frame))
        for frame in frames
    )
    error_scale = sqrt(
        sum(ratio(lit(1), F.sum("rated").over(frame)) for frame in frames)
    )
    has_all_months = (
        sum(F.count("ship_month").over(frame) for frame in frames) == 2 * months
    )
    drop_scores = counts.withColumn(
        "fall", when(has_all_months, (old_rate - new_rate) / error_scale)
    )
    return (
        drop_scores.where(col("fall") > 0).agg(max_by("ship_month", "fall")).first()[0]
    )


def explain_on_time_drop(
    detail: ShipmentView,
    month: date | None = None,
    months: int = 1,
    main_share_pct: int = 80,
) -> DataFrame:
    """Rank the slices driving the drop in the ``months`` from ``month``, versus the prior period.

    ``month`` defaults to the start of the steepest drop. A null attribute matches any value. The
    counts, rates, ``points_lost`` and ``z_score`` cover all shipments matching a slice, so they can
    overlap between slices. The ``credited`` columns cover only the cells attributed to a slice, and
    their shares sum to 100. The top slices, up to ``main_share_pct``, are flagged as main drivers.

    ``z_score`` is the number of standard errors by which a slice's drop exceeds the network-wide
    drop. With this many comparisons, only a score above about 4 suggests a slice-specific cause
    rather than a general decline or noise. Returns no rows if the rate did not drop.
    """
    start = trunc(
        lit(month or find_steepest_drop(detail, months)).cast("date"), "month"
    )
    slices = _select_driver_slices(
        _with_points_lost(_count_cells(detail, start, months))
    )
    rank_window = Window.orderBy(desc("credited_points"), *ATTRIBUTES)
    total_drop = _grand_total("credited_points")
    share = percent("credited_points", total_drop)
    cumulative_share = percent(F.sum("credited_points").over(rank_window), total_drop)
    return slices.select(
        row_number().over(rank_window).alias("rnk"),
        start.alias("ship_month"),
        *ATTRIBUTES,
        col("rated_before").alias("previous_rated_shipments"),
        col("rated").alias("rated_shipments"),
        percent("on_time_before", "rated_before").alias("previous_on_time_pct"),
        percent("on_time", "rated").alias("on_time_pct"),
        "points_lost",
        _z_score().alias("z_score"),
        "credited_shipments",
        "credited_points",
        share.alias("credited_share_pct"),
        cumulative_share.alias("cumulative_share_pct"),
        (F.round(cumulative_share - share, 6) < main_share_pct).alias("is_main_driver"),
    ).orderBy("rnk")


def _count_cells(detail: ShipmentView, start: Column, months: int) -> DataFrame:
    """Aggregate counts per cell for the ``months`` from ``start`` and for the prior period."""
    ship_date = col("shipment_date")
    region_columns = ["warehouse_region", "customer_region"]
    grain = [
        "warehouse_name",
        *region_columns,
        "customer_segment",
        "ship_weekday",
        "is_later",
    ]
    period_columns = {
        f"{name}{suffix}": when(col("is_later") == is_later, col(name))
        for name in ("rated", "on_time")
        for suffix, is_later in (("_before", False), ("", True))
    }
    counts = (
        detail.where(
            (ship_date >= add_months(start, -months))
            & (ship_date < add_months(start, months))
        )
        .where(isnotnull("on_time_flag"))
        .adding((ship_date >= start).alias("is_later"))
        .totals(grain, ["rated", "on_time"])
        .withColumns({"lane": concat_ws(" > ", *region_columns), **period_columns})
    )
    return add_up(counts, ATTRIBUTES, _COUNT_COLUMNS)


def _with_points_lost(cells: DataFrame) -> DataFrame:
    """Add each cell's percentage-point contribution and its variance, up to a common factor."""
    old_rate = ratio(_grand_total("on_time_before"), _grand_total("rated_before"))
    new_rate = ratio(_grand_total("on_time"), _grand_total("rated"))

    def compute_lift(on_time_column: str, rated_column: str) -> Column:
        return percent(
            col(on_time_column) - old_rate * col(rated_column),
            _grand_total(rated_column),
        )

    metrics = {
        "points_lost": compute_lift("on_time_before", "rated_before")
        - compute_lift("on_time", "rated"),
        "variance": sum(
            ratio(count, _grand_total(count) ** 2)
            for count in ("rated_before", "rated")
        ),
        "old_rate": old_rate,
        "new_rate": new_rate,
    }
    return cells.withColumns(metrics).where("new_rate < old_rate")


def _select_driver_slices(cells: DataFrame) -> DataFrame:
    """Return the slices that are most significant for some cell. Ties go to the simpler slice."""

    def build_slice_key(fixed_attributes: tuple[str, ...]) -> Column:
        fields = (
            when(lit(name in fixed_attributes), col(name)).alias(name)
            for name in ATTRIBUTES
        )
        return struct(*fields)

    sizes = range(1, len(ATTRIBUTES) + 1)
    slice_keys = [
        build_slice_key(subset)
        for size in sizes
        for subset in combinations(ATTRIBUTES, size)
    ]
    candidate_slices = explode_records(
        {"choice": i, "slice": key} for i, key in enumerate(slice_keys)
    )
    slice_window = Window.partitionBy("slice")
    significance = F.sum("points_lost").over(slice_window) / sqrt(
        F.sum("variance").over(slice_window)
    )
    rank_window = Window.partitionBy(*ATTRIBUTES).orderBy(desc("evidence"), "choice")
    is_credited = col("preference") == 1
    return (
        cells.select("*", candidate_slices)
        .withColumn("evidence", F.round(significance, 9))
        .withColumn("preference", row_number().over(rank_window))
        .groupBy(*(f"slice.{name}" for name in ATTRIBUTES), "old_rate", "new_rate")
        .agg(
            *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "points_lost")),
            F.sum(when(is_credited, col("rated"))).alias("credited_shipments"),
            F.sum(when(is_credited, col("points_lost"))).alias("credited_points"),
        )
        .where(isnotnull("credited_points"))
    )


def _z_score() -> Column:
    old_rate = col("old_rate")
    new_rate = col("new_rate")
    slice_drop = ratio("on_time_before", "rated_before") - ratio("on_time", "rated")
    variance = sum(
        ratio(rate * (1 - rate), count)
        for rate, count in ((old_rate, "rated_before"), (new_rate, "rated"))
    )
    return ratio(slice_drop - (old_rate - new_rate), sqrt(variance))


def _grand_total(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy())


def run_on_time_drop_drivers(
    spark: SparkSession, data_dir: str, month: date | None = None, months: int = 1
) -> DataFrame:
    """Report the warehouses, lanes, segments and weekdays driving a monthly on-time rate drop."""
    return explain_on_time_drop(
        build_detail_view(read_star(spark, data_dir)), month, months
    )


def run_express_drop_drivers(
    spark: SparkSession, data_dir: str, month: date | None = None, months: int = 3
) -> DataFrame:
    """Report the drivers of the express service's quarter-over-quarter on-time rate drop."""
    star = read_star(spark, data_dir, fact="express_shipments")
    return explain_on_time_drop(build_detail_view(star), month, months)
