"""Tests for the KPI reports, using small inputs with hand-calculated expected values."""

from datetime import date

import pytest

from freightloom.operators.views import build_detail_view
from freightloom.plans.kpis import deploy, procedures, reports
from freightloom.plans.kpis.detail import shipment_detail
from freightloom.plans.kpis.report_run import REPORTS, publish_reports
from freightloom.plans.loading.monthly_fact import write_partitioned_by_month
from freightloom.sources.outputs import Output
from freightloom.sources.tables import read_star
from tests.builders import (
    customer,
    make_shipment,
    make_star_schema,
    collect_tuples,
    warehouse,
)
from tests.comparison import assert_same_table
from tests.stops import stopped_before_publishing


def detail(spark, shipments, **dimensions):
    return build_detail_view(make_star_schema(spark, shipments, **dimensions))


def test_on_time_rate_includes_cancelled_and_excludes_in_transit_shipments(spark):
    statuses = {
        1: ["Delivered", "Cancelled", "In Transit"],
        2: ["In Transit"],
        3: ["Cancelled"],
    }
    rows = [
        make_shipment(0, status, warehouse=warehouse_id)
        for warehouse_id in statuses
        for status in statuses[warehouse_id]
    ]
    report = reports.on_time_by_warehouse(detail(spark, rows))
    assert collect_tuples(report) == [("Hub 1", 2, 1, 50.0), ("Hub 3", 1, 0, 0.0)]


def test_on_time_rate_groups_by_warehouse_name_and_rounds_half_up(spark):
    rows = [
        make_shipment(0),
        *(make_shipment(n, "Delayed", warehouse=2) for n in range(1, 16)),
    ]
    same_name_warehouses = [warehouse(1, "Twin"), warehouse(2, "Twin", "North")]
    report = reports.on_time_by_warehouse(
        detail(spark, rows, warehouses=same_name_warehouses)
    )
    assert collect_tuples(report) == [("Twin", 16, 1, 6.3)]


def test_growth_skips_empty_months_and_is_null_after_zero_revenue(spark):
    revenue = {"2025-12-31": 200, "2026-01-01": 100, "2026-03-01": 0, "2026-04-01": 50}
    rows = [
        make_shipment(0, day=day, revenue=amount) for day, amount in revenue.items()
    ]
    rows.append(make_shipment(1, "Cancelled", day="2026-02-01"))
    trend = reports.monthly_trend(detail(spark, rows))
    assert collect_tuples(
        trend.drop("ship_year", "ship_month_num", "total_revenue", "total_profit")
    ) == [
        ("Dec-2025", 12.5, None, None),
        ("Jan-2026", 25.0, "-100.00", -50.0),
        ("Mar-2026", None, "-100.00", -100.0),
        ("Apr-2026", 50.0, "50.00", None),
    ]


def test_top_customers_includes_ties_for_tenth_place(spark):
    profits = [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 2]
    rows = [
        make_shipment(n, customer=n, profit=profit) for n, profit in enumerate(profits)
    ]
    ranks = sorted(
        row.rnk for row in reports.top_customers(detail(spark, rows)).collect()
    )
    assert ranks == [*range(1, 11), 10]


def test_mean_delay_is_rounded_after_subtraction(spark):
    days = [("1.1", "1.2"), ("1.0", "1.0"), ("1.0", "1.0")]
    rows = [
        make_shipment(0, planned=planned, actual=actual) for planned, actual in days
    ]
    report = reports.transit_vs_planned(
        detail(spark, [*rows, make_shipment(1, "Returned", actual=9)])
    )
    assert collect_tuples(report) == [("Hub 1", 1.03, 1.07, 0.03)]


def test_period_summary_includes_boundary_dates_and_all_statuses(spark):
    days = ["2025-12-31", "2026-01-01", "2026-03-31", "2026-04-01"]
    view = detail(
        spark, [make_shipment(0, "In Transit", day=day, revenue=0) for day in days]
    )
    summary = procedures.warehouse_period_summary(
        view, date(2026, 1, 1), date(2026, 3, 31)
    )
    assert collect_tuples(summary) == [("Hub 1", 2, "0.00", "50.00", None, None)]


@pytest.mark.parametrize(
    "report, sql_arguments, arguments",
    [
        (
            procedures.warehouse_period_summary,
            "DATE '2025-02-10', DATE '2025-06-30'",
            [date(2025, 2, 10), date(2025, 6, 30)],
        ),
        (procedures.delivery_status_summary, "", []),
        (procedures.delivery_status_summary, "'Velmora Hub'", ["Velmora Hub"]),
        (procedures.delivery_status_summary, "region => 'South'", [None, "South"]),
        (
            procedures.delivery_status_summary,
            "'Velmora Hub', 'Moon'",
            ["Velmora Hub", "Moon"],
        ),
    ],
)
def test_sql_and_python_results_match(
    spark, data_sets, report, sql_arguments, arguments
):
    star = read_star(spark, str(data_sets / "sf0.001"))
    procedures.register_sql(star)
    sql_result = spark.sql(f"SELECT * FROM {report.__name__}({sql_arguments})")
    assert_same_table(
        sql_result.toArrow(), report(build_detail_view(star), *arguments).toArrow()
    )


def test_restarted_report_run_resumes_from_original_snapshot(spark, tmp_path):
    star = make_star_schema(spark, [make_shipment(1)], customers=map(customer, (1, 2)))
    output_dir = str(tmp_path)
    updated_star = make_star_schema(
        spark, [make_shipment(n, warehouse=n, customer=n) for n in range(3)]
    )
    with stopped_before_publishing(after=1):
        publish_reports(star, output_dir, "monday")
    assert collect_tuples(
        publish_reports(updated_star, output_dir, "monday", ["top_customers"])
    ) == [("top_customers", 1)]
    published_dirs = Output(spark, output_dir).folders("top_customers")

    assert dict(
        collect_tuples(publish_reports(updated_star, output_dir, "monday"))
    ) == dict.fromkeys(REPORTS, 1)
    assert Output(spark, output_dir).folders("top_customers") == published_dirs
    assert (
        publish_reports(updated_star, output_dir, "tuesday", ["top_customers"])
        .first()
        .row_count
        == 3
    )


def test_single_report_skips_detail_snapshot_and_is_rebuilt_when_reports_are_added(
    spark, tmp_path
):
    star = make_star_schema(spark, [make_shipment(1)])
    output_dir = str(tmp_path)
    assert (
        publish_reports(star, output_dir, "monday", ["top_customers"]).first().row_count
        == 1
    )
    assert [name for name in REPORTS if name in Output(spark, output_dir)] == [
        "top_customers"
    ]

    updated_star = make_star_schema(
        spark, [make_shipment(n, warehouse=n, customer=n) for n in range(3)]
    )
    assert (
        publish_reports(updated_star, output_dir, "monday", ["top_customers"])
        .first()
        .row_count
        == 1
    )
    assert (
        publish_reports(updated_star, output_dir, "monday", ["on_time_by_warehouse"])
        .first()
        .row_count
        == 3
    )
    assert Output(spark, output_dir).read("top_customers").count() == 3


def test_unknown_report_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="best_guess"):
        publish_reports(
            make_star_schema(spark, []), str(tmp_path), "monday", ["best_guess"]
        )


def test_procedure_jobs_register_sql_functions_with_sorted_output(spark, data_sets):
    session = spark.newSession()
    data_dir = str(data_sets / "sf0.01")
    by_period = procedures.run_warehouse_period_summary(session, data_dir)
    query = (
        "SELECT * FROM warehouse_period_summary(DATE '2026-01-01', DATE '2026-03-31')"
    )
    assert collect_tuples(session.sql(query), "total_revenue") == collect_tuples(
        by_period, "total_revenue"
    )
    procedures.run_delivery_status_summary(session, data_dir)
    by_status = session.sql("SELECT * FROM delivery_status_summary()")
    sort_keys = collect_tuples(by_status, "warehouse_name", "delivery_status")
    assert sort_keys == sorted(sort_keys)


def test_period_summary_prunes_month_partitions(spark, data_sets, tmp_path):
    data_dir = str(data_sets / "sf0.001")
    write_partitioned_by_month(read_star(spark, data_dir).shipments, str(tmp_path))
    summary = procedures.run_warehouse_period_summary(spark, f"{tmp_path},{data_dir}")
    scanned_months = {
        path.split("part=")[1][:7] for path in summary.inputFiles() if "part=" in path
    }
    assert scanned_months == {"2026-01", "2026-02", "2026-03"}
    unpruned = procedures.run_warehouse_period_summary(spark, data_dir)
    assert_same_table(summary.toArrow(), unpruned.toArrow())


def test_deployed_objects_persist_across_sessions_and_reflect_later_loads(spark):
    def query_revenues():
        session = spark.newSession()
        session.sql("USE logistics")
        summary = session.sql(
            "SELECT * FROM delivery_status_summary(region => 'South')"
        )
        return collect_tuples(summary, "warehouse_name", "total_revenue")

    star = make_star_schema(
        spark, [make_shipment(1, warehouse=2), make_shipment(2, revenue=5)]
    )
    for _ in range(2):
        deploy.deploy_star(star, "logistics")
    assert query_revenues() == [("Hub 1", "5.00"), ("Hub 2", "100.00")]
    view = spark.newSession().table("logistics.shipment_detail")
    assert_same_table(view.toArrow(), shipment_detail(star).toArrow())
    make_star_schema(spark, [make_shipment(3)]).shipments.write.insertInto(
        "logistics.shipments"
    )
    assert query_revenues() == [("Hub 1", "105.00"), ("Hub 2", "100.00")]
