"""Tests for the dashboard datasets, using small inputs with hand-calculated expected values."""

from datetime import date

import pytest

from freightloom.operators.views import ShipmentView, build_flat_view, read_flat_view
from freightloom.plans.dashboard import (
    filter_cube,
    interactive,
    measures,
    preview,
    workbook,
)
from freightloom.plans.loading.export import export_flat_file
from tests.builders import (
    customer,
    make_shipment,
    make_star_schema,
    collect_tuples,
    warehouse,
    write_tables,
)


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        make_shipment(1, day="2025-07-10", revenue=300, profit=30, margin=10),
        make_shipment(
            2,
            "Delayed",
            day="2024-07-10",
            revenue=100,
            profit=50,
            margin=50,
            warehouse=2,
        ),
        make_shipment(3, day="2024-12-01", revenue=0, profit=0, margin=0, warehouse=2),
        make_shipment(
            4,
            "Cancelled",
            day="2025-01-01",
            revenue=100,
            profit=90,
            margin=90,
            warehouse=3,
        ),
        make_shipment(5, day="2025-07-11", customer=2),
    ]
    return make_star_schema(
        spark, rows, customers=[customer(1), customer(2, segment="Wholesale")]
    )


@pytest.fixture(scope="module")
def flat(star):
    return build_flat_view(star.shipments, star.warehouses, star.customers)


def test_preview_of_exported_flat_file_is_stored_in_chart_order(star, tmp_path):
    exported = export_flat_file(
        star.shipments, star.warehouses, star.customers, f"{tmp_path}/flat"
    )
    panels = preview.publish_preview(ShipmentView(exported), f"{tmp_path}/preview")
    assert collect_tuples(panels["cards"]) == [("all", 5, 60.0, "500.00", 21.25)]
    assert collect_tuples(panels["monthly"], "month") == [
        ("2024-07",),
        ("2024-12",),
        ("2025-07",),
    ]
    assert collect_tuples(panels["warehouse"]) == [
        ("Hub 3", 0.0),
        ("Hub 2", 50.0),
        ("Hub 1", 100.0),
    ]
    assert collect_tuples(panels["segment"]) == [("Wholesale", 25.0), ("Retail", 20.0)]
    assert collect_tuples(panels["status"], "shipments") == [
        (3,),
        (1,),
        (None,),
        (None,),
        (1,),
    ]


def test_card_labels_round_half_to_even(spark, tmp_path):
    statuses = ["Delivered"] * 100 + ["Delayed"] * 1500
    rows = [
        make_shipment(n, s, revenue="78.12", margin="12.35")
        for n, s in enumerate(statuses)
    ]
    rows[0]["freight_revenue_inr"] = "86.12"
    dimensions = {"warehouses": [warehouse()], "customers": [customer()]}
    data_dir = write_tables(tmp_path, shipments=rows, **dimensions)
    assert collect_tuples(preview.run_kpi_cards(spark, data_dir), "value", "label") == [
        (1600.0, "1,600"),
        (6.25, "6.2%"),
        (125_000.0, "0.12M"),
        (12.35, "12.4%"),
    ]


def test_worksheets_aggregate_across_years_and_include_cancellations(flat):
    trend = workbook.build_worksheets(flat)["monthly_trend"]
    assert dict(collect_tuples(trend, "month_of_year", "revenue")) == {
        1: "100.00",
        7: "500.00",
        12: "0.00",
    }


def test_computes_all_five_margin_definitions(flat):
    retail = measures.compare_margin_definitions(flat).where(
        "customer_segment = 'Retail'"
    )
    assert collect_tuples(retail) == [("Retail", 20.0, 20.0, 0.34, 20.0, 50.0)]


def test_dimensions_and_measures_are_selected_by_name(flat):
    result = measures.aggregate_measures(
        flat, ["month_of_year", "customer_name"], ["delayed_shipments"]
    )
    assert sorted(collect_tuples(result.where("month_of_year = 7"))) == [
        (7, "Shop 1", 1),
        (7, "Shop 2", 0),
    ]
    assert collect_tuples(
        measures.aggregate_measures(flat, [], ["shipments", "on_time_rate"])
    ) == [(5, 0.6)]
    with pytest.raises(ValueError, match="weight"):
        measures.aggregate_measures(flat, ["state"], ["weight"])


def test_cube_counts_distinct_customers_per_cell(flat):
    cube = filter_cube.build_filter_cube(flat)
    by_month = cube.where(
        "coalesce(warehouse_region, customer_segment, delivery_status) IS NULL"
    )
    active = dict(collect_tuples(by_month, "ship_month", "active_customers"))
    assert active == {"2024-07": 1, "2024-12": 1, "2025-01": 1, "2025-07": 2, None: 2}


def test_selection_cross_filters_only_other_worksheets(spark):
    rows = [
        make_shipment(1),
        make_shipment(2, "Delayed"),
        make_shipment(3, "Delayed", warehouse=2, revenue=7),
    ]
    star = make_star_schema(
        spark, [*rows, make_shipment(4, "Delayed", day="2026-03-03")]
    )
    request = interactive.DashboardRequest(
        end=date(2026, 3, 2),
        selections={"status": "Delayed", "month": "3"},
        measures=["revenue"],
    )
    flat = build_flat_view(star.shipments, star.warehouses, star.customers)
    assert sorted(
        collect_tuples(interactive.answer_request(flat, request), "label", "value")
    ) == [
        ("3", 107),
        ("Delayed", 107),
        ("Delivered", 100),
        ("Hub 1", 100),
        ("Hub 2", 7),
        ("Retail", 107),
    ]


def test_fact_table_without_dimensions_raises_even_if_export_exists(
    spark, star, tmp_path
):
    export_flat_file(star.shipments, star.warehouses, star.customers, str(tmp_path))
    star.shipments.write.parquet(f"{tmp_path}/shipments.parquet")
    with pytest.raises(FileNotFoundError, match="warehouses"):
        read_flat_view(spark, str(tmp_path))
