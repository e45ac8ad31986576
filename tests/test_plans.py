"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest

from freightloom.catalog import get_jobs
from tests.comparison import get_physical_plan


@pytest.fixture
def plan_of(spark, data_sets):
    return lambda job_name: get_physical_plan(
        get_jobs()[job_name](spark, str(data_sets / "sf0.01"))
    )


def test_report_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    [scan] = re.findall(
        r"FileScan.*shipments\.parquet.*", plan_of("warehouse_period_summary")
    )
    assert "GreaterThanOrEqual(shipment_date,2026-01-01)" in scan
    assert "shipment_id" not in scan and "delivery_status" not in scan


@pytest.mark.parametrize(
    "name", ["shipment_detail", "csv_typed_read", "dq_derived_columns"]
)
def test_row_level_transformations_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize("name", ["top_customers", "top_customers_per_warehouse"])
def test_top_n_uses_partial_window_group_limit(plan_of, name):
    assert re.search(r"WindowGroupLimit.*10, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "inactive_customers",
        "rolling_on_time_rate",
        "daily_open_shipments",
        "smoothed_daily_volume",
        "segment_revenue_as_shipped",
        "customer_rfm_scores",
        "warehouse_volume_forecast",
    ],
)
def test_calendar_and_threshold_jobs_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan_of(name))


def test_foreign_key_audit_scans_fact_table_once(plan_of):
    assert (
        len(re.findall(r"FileScan.*shipments\.parquet", plan_of("dq_foreign_key"))) == 1
    )
