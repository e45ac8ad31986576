"""Running sums, lag and lead over window partitions of any size.

A standard window sorts each group in one task, which fails when one customer has a third of the
rows or when the whole table is a single group. This module range-partitions the rows into slices of
similar size. The window runs within each slice, and a small per-slice aggregate carries the result
across slice boundaries. The rows themselves are shuffled once, as with a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from freightloom.functions.arithmetic import zero_if_null
from freightloom.operators.lookup import shuffle_partitions

# Average slice size, until the limit of SLICES_PER_TASK slices per shuffle partition is reached.
ROWS_PER_SLICE = 5_000
SLICES_PER_TASK = 8


class SlicedWindow:
    """A ``PARTITION BY keys ORDER BY order`` window with slice boundaries sampled from a table.

    ``keys`` may be empty. The ``keys`` and ``order`` columns must be non-null and together uniquely
    identify a row. Boundaries only affect load balancing: results are exact for any DataFrame with
    these columns. Each method scans its input twice, so materialize expensive inputs first.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._cut_count, self._cuts = _draw_cuts(rows.select(*keys, *order), keys)
        self._within = Window.partitionBy(*keys, "_slice").orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy("_slice")

    def running_sums(self, rows: DataFrame, **amounts: Column) -> DataFrame:
        """Add each non-null amount's running sum within the group, including the current row."""
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        return self._evaluate(
            rows,
            within={
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            },
            summaries={name: F.sum(amount) for name, amount in amounts.items()},
            carry=lambda name: F.sum(name).over(prior_slices_window),
            combine=lambda local_sum, offset: local_sum + zero_if_null(offset),
        )

    def previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the lag of each non-null value; the result is null in a group's first row."""
        return self._neighbour(rows, values, lag, max_by)

    def following(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the lead of each non-null value; the result is null in a group's last row."""
        return self._neighbour(rows, values, lead, min_by)

    def _neighbour(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        offset_fn: Callable[[Column | str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        return self._evaluate(
            rows,
            within={
                name: offset_fn(value).over(self._within)
                for name, value in values.items()
            },
            summaries={
                name: boundary_agg(value, struct(*self._order))
                for name, value in values.items()
            },
            carry=lambda name: offset_fn(name).over(self._across),
            combine=coalesce,
        )

    def _evaluate(
        self,
        rows: DataFrame,
        within: Mapping[str, Column],
        summaries: Mapping[str, Column],
        carry: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        sliced_df = self._with_slice(rows)
        windowed_df = sliced_df.withColumns(dict(within))
        if not self._cut_count:
            return windowed_df.drop("_slice")

        # Only groups that span a slice boundary need carry-over: at most two rows per boundary.
        slice_keys = [*self._keys, "_slice"]
        carry_df = (
            self._with_slice(self._in_cut_groups(rows))
            .groupBy(slice_keys)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                *slice_keys,
                struct(*(carry(name).alias(name) for name in within)).alias("_carry"),
            )
        )
        combined_columns = {
            name: combine(col(name), col(f"_carry.{name}")) for name in within
        }
        joined_df = windowed_df.join(
            broadcast(carry_df), slice_keys, "left"
        ).withColumns(combined_columns)
        return joined_df.select(windowed_df.drop("_slice").columns)

    def _in_cut_groups(self, rows: DataFrame) -> DataFrame:
        if not self._keys:
            return rows
        boundaries_df = rows.sparkSession.range(1, numPartitions=1).select(
            inline(self._cuts)
        )
        return rows.join(
            broadcast(boundaries_df.select(self._keys)), self._keys, "left_semi"
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        sort_key = struct(*self._keys, *self._order)
        return add_bucket_index(rows, "_slice", sort_key, self._cuts, self._cut_count)


def add_bucket_index(
    rows: DataFrame, name: str, value: Column, boundaries: Column, size: int
) -> DataFrame:
    """Add a column counting the ``size`` sorted boundaries <= ``value``, using binary search."""
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(size.bit_length())):
        candidate_index = col(name) + 2**bit
        is_at_or_above = get(boundaries, candidate_index - 1) <= value
        rows = rows.withColumn(
            name, when(is_at_or_above, candidate_index).otherwise(col(name))
        )
    return rows


def _draw_cuts(sort_keys_df: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Sample a limited number of slice boundaries; return their count and a sorted array literal.

    A group sampled only once is no larger than a slice or two, so it is not split.
    """
    columns = sort_keys_df.columns
    num_boundaries, boundaries_json = (
        sort_keys_df.sample(1 / ROWS_PER_SLICE, seed=0)
        .distinct()
        .orderBy(F.hash(*columns))
        .limit(SLICES_PER_TASK * shuffle_partitions(sort_keys_df))
        .withColumn("_draws", count(lit(1)).over(Window.partitionBy(*keys)))
        .where(col("_draws") > 1)
        .agg(count(lit(1)), to_json(collect_list(struct(*columns))))
        .first()
    )
    return num_boundaries, sort_array(
        from_json(lit(boundaries_json), ArrayType(sort_keys_df.schema))
    )
