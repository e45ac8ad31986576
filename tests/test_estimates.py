"""Tests for sketch error bounds and for stratified sample size and representativeness."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from freightloom.operators import sliced_window
from freightloom.plans.estimates import extract, sketches
from freightloom.sources.tables import read_table
from tests.builders import collect_tuples
from tests.comparison import run_duckdb_query


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_sets, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_sets / "sf0.1")


def test_approx_distinct_customers_are_within_error_bound(spark, data_dir):
    join_keys = ["warehouse_id", "ship_month", "shipments"]
    exact = run_duckdb_query(
        data_dir,
        """select warehouse_id, date_trunc('month', shipment_date)::date as ship_month,
               count(*) as shipments, count(distinct customer_id) as customers
           from shipments group by cube (warehouse_id, ship_month)""",
    ).to_pandas()
    estimated = (
        sketches.run_approx_active_customers(spark, data_dir).toArrow().to_pandas()
    )
    joined = exact.merge(estimated, on=join_keys)
    error = (joined.active_customers - joined.customers).abs()
    assert len(joined) == len(exact) == len(estimated)
    assert (error <= np.maximum(3, 0.05 * joined.customers)).all()


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    billed = run_duckdb_query(
        data_dir,
        """select customer_segment, freight_revenue_inr::double as revenue
           from shipments join customers using (customer_id)
           where delivery_status != 'Cancelled'""",
    ).to_pandas()
    result = sketches.run_approx_revenue_percentiles(spark, data_dir).collect()
    assert len(result) == 5 * billed.customer_segment.nunique()
    for segment, percentile, shipment_count, revenue in result:
        amounts = billed.revenue[billed.customer_segment == segment]
        estimate = float(revenue)
        assert shipment_count == len(amounts) and (amounts == estimate).any()
        assert (amounts < estimate).mean() <= percentile / 100 + 0.002
        assert (amounts <= estimate).mean() >= percentile / 100 - 0.002


@pytest.mark.parametrize("step", [1, -1], ids=["heavy first", "heavy last"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, step):
    row_id = col("id")
    heavy_hitter_id = (
        when(row_id < 100_000, -1).when(row_id < 101_500, -2).when(row_id < 102_699, -3)
    )
    bounds = (0, 300_000) if step > 0 else (299_999, -1)
    df = spark.range(*bounds, step).select(
        heavy_hitter_id.otherwise(row_id).alias("customer_id")
    )
    result = sorted(collect_tuples(sketches.estimate_heavy_hitters(df)))
    assert result == [
        (-2, pytest.approx(1_500, abs=150), 300_000),
        (-1, pytest.approx(100_000, abs=150), 300_000),
    ]


def test_sample_meets_stratum_quotas_and_preserves_date_distribution(spark, data_dir):
    population = run_duckdb_query(data_dir, "from shipments").to_pandas()
    sample = (
        extract.run_sampled_dashboard_extract(spark, data_dir).toArrow().to_pandas()
    )
    sizes = population.groupby(extract.STRATUM_COLUMNS).size()
    strata = sample.groupby(extract.STRATUM_COLUMNS)
    assert sample.shipment_id.is_unique and len(sample.merge(population)) == len(sample)
    assert strata.size().equals((sizes + 99) // 100)
    assert np.allclose(strata.weight.sum(), sizes)
    if len(population) > 100_000:
        by_day = sample.groupby("shipment_date").weight.sum()
        cumulative_error = by_day.sub(
            population.groupby("shipment_date").size(), fill_value=0
        ).cumsum()
        assert cumulative_error.abs().max() / len(population) < 0.05


def test_sample_is_independent_of_row_order_and_tuning(spark, data_sets, monkeypatch):
    shipments = read_table(spark, str(data_sets / "sf0.01"), "shipments")
    expected = sorted(collect_tuples(extract.build_stratified_sample(shipments)))
    monkeypatch.setattr(extract, "SHORTLIST_MARGIN", 0.1)
    monkeypatch.setattr(sliced_window, "ROWS_PER_SLICE", 20)
    assert (
        sorted(
            collect_tuples(extract.build_stratified_sample(shipments.repartition(5)))
        )
        == expected
    )
