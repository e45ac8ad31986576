"""A range-partitioned output table that supports upserts by key."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    from_json,
    get,
    lit,
    spark_partition_id,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from freightloom.operators.key_filter import build_shared_key_filter
from freightloom.operators.lookup import fits_broadcast, prefilter_by_keys
from freightloom.operators.sliced_window import add_bucket_index
from freightloom.sources.outputs import PARTITION_COLUMN, Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize

IS_REMOVED = "is_removed"

# Average row count of a new partition. It doubles each time the table gains MAX_NEW_PARTITIONS
# partitions (also the limit per upsert), so the partition count is logarithmic in the row count.
ROWS_PER_PART = 50_000
MAX_NEW_PARTITIONS = 1024

# Skip the pre-write shuffle if that yields at most this many files per partition on average.
FILES_PER_PARTITION = 4

_MIN_LONG = -(2**63)


class KeyedTable:
    """A table range-partitioned by its first key column, an integer, date or timestamp.

    Each partition is named after its lower bound. An upsert reads and rewrites only the partitions
    its keys fall in, which are few when keys increase in arrival order. Reads are plain scans.
    Keys must not be null. Methods evaluate their inputs repeatedly, so materialize expensive ones.
    """

    def __init__(self, output: Output, name: str, keys: Sequence[str]) -> None:
        self._output = output
        self._name = name
        self._keys = list(keys)

    @property
    def exists(self) -> bool:
        return self._name in self._output

    def read(self, for_keys_of: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or a superset of the rows whose keys occur in ``for_keys_of``."""
        if for_keys_of is None:
            return self._output.read(self._name)
        rows = self._output.read(self._name, self._parts_of(for_keys_of))
        return prefilter_by_keys(rows, for_keys_of, *self._keys).select(rows.columns)

    def unknown(self, rows: DataFrame, keys_from: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table.

        ``keys_from`` must contain every key in ``rows`` and should be cheap to evaluate.
        """
        if not self.exists:
            return rows
        return rows.join(self.read(keys_from), self._keys, "left_anti").select(
            rows.columns
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace one row per key, deleting keys whose ``is_removed`` column is true."""
        affected_partitions, new_bounds = run_in_parallel(
            self._output.spark,
            lambda: self._parts_of(rows),
            lambda: self._draw_cuts(rows),
        )
        upserts_df = (
            rows.where(~col(IS_REMOVED)) if IS_REMOVED in rows.columns else rows
        )
        upserts_df = upserts_df.drop(IS_REMOVED)
        bounds = [*self._starts(), *new_bounds]
        if affected_partitions:
            existing_df = self._output.read(self._name, affected_partitions)
            partitioned_df = self._merged(
                existing_df, rows.select(self._keys), upserts_df, bounds
            )
        elif self._can_stay(upserts_df, bounds):
            partitioned_df = self._with_part(upserts_df, bounds)
        else:
            partitioned_df = self._gathered(upserts_df, bounds)
        self._output.replace_parts(
            self._name,
            partitioned_df,
            col(PARTITION_COLUMN),
            emptied=affected_partitions,
        )

    def accumulate(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate rows into the table and return the upserted rows.

        ``combine`` receives the new rows and matching existing rows, projected to the columns of
        ``rows``, and reduces them to one row per key.
        """
        if self.exists:
            keys = rows.select(self._keys).distinct()
            existing_df = self.read(for_keys_of=rows).join(
                keys, self._keys, "left_semi"
            )
            rows = rows.unionByName(existing_df.select(rows.columns))
        combined_df = materialize(combine(rows), self._name, read_by=self._output.spark)
        self.upsert(combined_df)
        return combined_df

    def _merged(
        self,
        existing_df: DataFrame,
        changed_keys: DataFrame,
        upserts_df: DataFrame,
        bounds: list[int],
    ) -> DataFrame:
        """Union the upserts with existing rows not in ``changed_keys``, and assign partitions."""
        keys = self._keys
        if not self._can_stay(existing_df, bounds):
            return self._gathered(
                upserts_df.unionByName(
                    existing_df.join(changed_keys, keys, "left_anti")
                ),
                bounds,
            )
        if fits_broadcast(changed_keys):
            unchanged_df = existing_df.join(broadcast(changed_keys), keys, "left_anti")
        else:
            flagged_df = build_shared_key_filter(existing_df, changed_keys).flag(
                existing_df, "_in_doubt"
            )
            unchanged_df = flagged_df.where(~col("_in_doubt")).select(
                existing_df.columns
            )
            candidates_df = flagged_df.where("_in_doubt").select(existing_df.columns)
            upserts_df = upserts_df.unionByName(
                candidates_df.join(changed_keys, keys, "left_anti")
            )
        return self._gathered(upserts_df, bounds).unionByName(
            self._with_part(unchanged_df, bounds)
        )

    def _can_stay(self, rows: DataFrame, bounds: list[int]) -> bool:
        """Return whether to skip the shuffle: the data is large and partitions span few tasks."""
        if fits_broadcast(rows):
            return False
        partitioned_keys = self._with_part(rows.select(self._keys), bounds)
        output_files = partitioned_keys.select(
            spark_partition_id(), PARTITION_COLUMN
        ).distinct()
        file_count, partition_count = output_files.agg(
            count(lit(1)), count_distinct(PARTITION_COLUMN)
        ).first()
        return file_count <= FILES_PER_PARTITION * partition_count

    def _gathered(self, rows: DataFrame, bounds: list[int]) -> DataFrame:
        return self._with_part(rows, bounds).hint("rebalance", PARTITION_COLUMN)

    def _starts(self) -> list[int]:
        return (
            [int(partition) for partition in self._output.folders(self._name)]
            if self.exists
            else []
        )

    def _parts_of(self, rows: DataFrame) -> set[str]:
        if not (bounds := self._starts()):
            return set()
        partitioned_keys = self._with_part(rows.select(self._keys).dropna(), bounds)
        return set(
            map(str, partitioned_keys.agg(collect_set(PARTITION_COLUMN)).first()[0])
        )

    def _draw_cuts(self, rows: DataFrame) -> list[int]:
        """Sample lower bounds for new partitions by key hash, so reruns are deterministic."""
        sample_interval = ROWS_PER_PART << len(self._starts()) // MAX_NEW_PARTITIONS
        key_hash = xxhash64(*self._keys)
        sampled_df = rows.where(key_hash % sample_interval == 0).select(
            key_hash.alias("draw"), self._position(rows)
        )
        return [
            bound
            for _, bound in sampled_df.orderBy("draw")
            .limit(MAX_NEW_PARTITIONS)
            .collect()
        ]

    def _with_part(self, rows: DataFrame, bounds: list[int]) -> DataFrame:
        bounds = sorted({_MIN_LONG, *bounds})
        bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
        bucketed_df = add_bucket_index(
            rows, PARTITION_COLUMN, self._position(rows), bounds_array, len(bounds)
        )
        return bucketed_df.withColumn(
            PARTITION_COLUMN, get(bounds_array, col(PARTITION_COLUMN) - 1)
        )

    def _position(self, rows: DataFrame) -> Column:
        key = self._keys[0]
        if isinstance(rows.schema[key].dataType, IntegralType):
            return col(key)
        return unix_date(col(key).cast("date"))
