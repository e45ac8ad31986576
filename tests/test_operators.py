"""Test that skew-resistant operators match native Spark results and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from freightloom.operators import lookup as lookups
from freightloom.operators import sliced_window
from freightloom.operators.lookup import (
    flag_unknown,
    grid_join,
    lookup,
    prefilter_by_keys,
)
from freightloom.operators.sliced_window import SlicedWindow
from freightloom.operators.versions import newest
from freightloom.sources.scratch import materialize
from tests.comparison import assert_same_table, get_physical_plan

ROWS = 30_000


@pytest.fixture
def cluster(spark, monkeypatch):
    """A session with broadcast joins and AQE partition coalescing disabled."""
    monkeypatch.setattr(lookups, "TINY_TABLE_BYTES", -1)
    monkeypatch.setattr(sliced_window, "ROWS_PER_SLICE", 300)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_skewed_df(session, hot_key):
    """Build a DataFrame in which half of the rows have the hot key."""
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id") % 997).cast("long")
    return session.range(ROWS).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("amount")
    )


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "how, hot_key", [("inner", 7), ("left", None), ("left_semi", 7), ("left_anti", -1)]
)
def test_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(
    cluster, how, hot_key
):
    df = make_skewed_df(cluster, hot_key)
    lookup_df = cluster.range(600).select(
        (col("id") % 500).alias("key"), col("id").alias("other")
    )
    salted_df = lookup(df, lookup_df, ["key"], row_id="id", how=how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert_same_table(
        salted_df.select(unsalted_df.columns).toArrow(), unsalted_df.toArrow()
    )
    assert largest_task_share(salted_df) < 0.25 < 0.5 <= largest_task_share(unsalted_df)


def test_lookup_selects_join_strategy_by_table_size(spark, monkeypatch):
    session = spark.newSession()
    lookup_df = materialize(
        session.range(50_000).select(xxhash64("id").alias("key")), "table"
    )

    def get_lookup_plan(threshold):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        return get_physical_plan(
            lookup(make_skewed_df(session, 7), lookup_df, ["key"], row_id="id")
        )

    assert "Exchange hashpartitioning" not in get_lookup_plan("1m")
    assert "ShuffledHashJoin" in get_lookup_plan("100k")
    monkeypatch.setattr(lookups, "HASHED_BYTES_PER_TASK", 10_000)
    assert "SortMergeJoin" in get_lookup_plan("100k")


def test_unknown_values_are_flagged_without_shuffling_the_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = make_skewed_df(session, None)
    flagged_df = flag_unknown(df, "key", session.range(5, 100_000), row_id="id")
    expected_df = df.withColumn("unknown_key", coalesce(col("key") < 5, lit(False)))
    assert "Exchange hashpartitioning" not in get_physical_plan(flagged_df)
    assert_same_table(flagged_df.toArrow(), expected_df.toArrow())


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df = spark.range(100)
    assert prefilter_by_keys(df, spark.range(10), "id").count() == 10
    assert prefilter_by_keys(df, spark.range(90, 10**9), "id") is df


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window_without_partition_skew(cluster, keys):
    df = make_skewed_df(cluster, 7)
    order_by = ["amount", "id"]
    id_col = col("id")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.sum("amount").over(window).alias("total"),
        lag(id_col).over(window).alias("before"),
        lead(id_col).over(window).alias("after"),
    )
    sliced = SlicedWindow(df, keys, order_by)
    result_df = sliced.running_sums(df, total=col("amount"))
    result_df = sliced.following(
        sliced.previous(result_df, before=id_col), after=id_col
    )
    assert_same_table(result_df.toArrow(), expected_df.toArrow())
    assert largest_task_share(result_df) < 0.35 < 0.5 <= largest_task_share(expected_df)


def test_latest_version_selection_partially_deduplicates_before_shuffle(spark):
    latest_df = newest(make_skewed_df(spark, 7), ["key"], order=["id"])
    assert latest_df.where("key = 7").first().id == ROWS - 2
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]


def test_grid_join_emits_each_pair_once_with_skew_on_either_side(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SAMPLE_ONE_IN", 2)
    left_df = spark.range(300).selectExpr(
        "id as a", "if(id < 200, id % 2, id % 50) as key"
    )
    right_df = spark.range(300).selectExpr(
        "id as b", "if(id < 200, 1 + id % 2, id % 50) as key"
    )
    joined_df = grid_join(left_df, right_df, ["key"], ("a", "b"))
    assert_same_table(joined_df.toArrow(), left_df.join(right_df, "key").toArrow())


def test_salting_adds_no_extra_join(cluster):
    lookup_df = cluster.range(1000).toDF("key")
    salted_df = lookup(make_skewed_df(cluster, 7), lookup_df, ["key"], row_id="id")
    assert "LeftOuter" not in get_physical_plan(salted_df)
    assert salted_df.count() == ROWS and largest_task_share(salted_df) < 0.25
