"""Tests for preparation, bulk load, export and monthly partitioning, with failures and reruns."""

from datetime import date
from pathlib import Path

import pytest

from freightloom.plans.loading import bulk_load, export, monthly_fact
from freightloom.plans.loading.derive import derive_shipments
from freightloom.plans.loading.prepare import prepare_shipments, run_bookings_to_star
from freightloom.schemas import SHIPMENTS, STAR_TABLES
from freightloom.sources import outputs
from freightloom.sources.csv_lines import read_file_lines
from freightloom.sources.outputs import Output
from freightloom.sources.tables import read_shipments
from tests.builders import (
    make_booking,
    calendar_day,
    csv_text,
    customer,
    make_dataframe,
    make_shipment,
    make_star_schema,
    collect_tuples,
    warehouse,
    write_tables,
)
from tests.comparison import assert_same_table
from tests.stops import stopped_before_publishing

AS_OF = date(2026, 6, 30)


def collect_derived_shipments(spark, bookings, *columns):
    return collect_tuples(
        derive_shipments(make_dataframe(spark, "bookings", bookings), AS_OF), *columns
    )


def read_output_lines(output, table_name):
    [folder] = output.folders(table_name).values()
    return {
        line
        for file in Path(folder).glob("*.csv")
        for line in file.read_text().splitlines()
    }


def test_status_roll_determines_status_on_time_flag_delivery_date_and_amounts(spark):
    status_rolls = ["0.0299", "0.0300", "0.0500", "0.2000"]
    columns = ["delivery_status", "on_time_flag", "delivery_date"]
    columns += ["freight_revenue_inr", "profit_inr"]
    assert collect_derived_shipments(
        spark, [make_booking(1, status_roll=roll) for roll in status_rolls], *columns
    ) == [
        ("Cancelled", False, None, "0.00", "0.00"),
        ("Returned", False, "2026-06-06", "100.00", "30.00"),
        ("Delayed", False, "2026-06-06", "100.00", "30.00"),
        ("Delivered", True, "2026-06-04", "100.00", "40.00"),
    ]


def test_in_transit_status_uses_unrounded_planned_days(spark):
    planned_days = ["3.000", "3.001", "2.250", "-4", "55"]
    bookings = [
        make_booking(1, shipment_date="2026-06-27", planned_days=days)
        for days in planned_days
    ]
    assert collect_derived_shipments(
        spark, bookings, "planned_transit_days", "delivery_status"
    ) == [
        ("3.0", "Delivered"),
        ("3.0", "In Transit"),
        ("2.2", "Delivered"),
        ("1.0", "Delivered"),
        ("10.0", "In Transit"),
    ]


def test_prepared_files_overwrite_previous_output_and_load_without_rejects(
    spark, tmp_path
):
    star = make_star_schema(
        spark, [make_shipment(1)], customers=[customer(1, ' "Doe", Jo\\')]
    )

    def prepare(bookings):
        bookings_df = make_dataframe(spark, "bookings", bookings)
        return prepare_shipments(
            bookings_df, star.warehouses, star.customers, AS_OF, f"{tmp_path}/csv"
        )

    prepare([make_booking(9)])
    incomplete = make_booking(3, base_freight=None)
    output = prepare(
        [
            make_booking(1),
            make_booking(1),
            make_booking(2, shipment_date=AS_OF),
            *[incomplete] * 2,
        ]
    )
    assert read_output_lines(output, "shipments") == {
        ",".join(SHIPMENTS.columns),
        "1,2026-06-01,2026-06-04,1,1,3.0,3.0,Delivered,1000.00,100.00,60.00,40.00,40.00,1",
        "2,2026-06-30,,1,1,3.0,3.0,In Transit,1000.00,100.00,60.00,40.00,40.00,",
    }
    assert max(collect_tuples(output.read("date_dim"))) == (
        "2026-07-14",
        2026,
        7,
        "Jul-2026",
        3,
        "Tuesday",
    )
    assert collect_tuples(output.read("incomplete_bookings"), "shipment_id") == [(3,)]
    assert collect_tuples(output.read("load_summary")) == [
        (2, 100.0, "200.00", "80.00", 40.0)
    ]
    assert output.read("flat_file").count() == output.read("status_counts").count() == 2

    lines_by_table = {
        t.name: read_file_lines(spark, *output.folders(t.name).values())
        for t in STAR_TABLES
    }
    loaded = bulk_load.load_star(lines_by_table, f"{tmp_path}/star", "first")
    assert bulk_load.quarantine(loaded).isEmpty()
    assert_same_table(
        loaded.read("shipments").toArrow(), output.read("facts").toArrow()
    )
    assert collect_tuples(loaded.read("customers")) == collect_tuples(star.customers)


def test_interrupted_load_publishes_nothing_and_resumes_at_fact_table(spark, tmp_path):
    # Synthetic input files covering each rejection reason.
    shipments = [
        make_shipment(1, planned=0),
        make_shipment(1, profit=1),
        make_shipment(1, profit=2),
        make_shipment(2, customer=2),
        make_shipment(3, cost=None),
        make_shipment("4.0"),
    ]
    lines_by_table = {
        "warehouses": csv_text([warehouse()]),
        "customers": csv_text([customer(1), customer(2, segment="Unheard of")]),
        "date_dim": csv_text([calendar_day("2026-03-02"), calendar_day("2026-03-05")]),
        "shipments": [*csv_text(shipments, sorted(SHIPMENTS.columns)), "5,cut off"],
    }
    for table, lines in lines_by_table.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "export.csv").write_text("\n".join(lines))
    load_args = (spark, str(tmp_path), str(tmp_path / "star"), "monday")

    with stopped_before_publishing():
        bulk_load.load_folder(*load_args)
    interrupted_output = Output(spark, str(tmp_path / "star"))
    assert list(interrupted_output) == []
    assert not interrupted_output.resume_draft(
        "tuesday"
    ) and interrupted_output.resume_draft("monday")

    output = bulk_load.load_folder(*load_args)
    assert output.folders("customers") == interrupted_output.folders("customers")
    assert collect_tuples(output.read("shipments"), "shipment_id", "profit_inr") == [
        (1, "1.00")
    ]
    assert sorted(
        collect_tuples(bulk_load.quarantine(output), "target", "line_no", "reason")
    ) == [
        ("customers", 3, "check"),
        ("shipments", 2, "check"),
        ("shipments", 4, "duplicate_key"),
        ("shipments", 5, "foreign_key"),
        ("shipments", 6, "missing_value"),
        ("shipments", 7, "bad_value"),
        ("shipments", 8, "malformed"),
    ]
    assert bulk_load.load_folder(*load_args).version == output.version


def test_export_is_not_published_on_round_trip_mismatch(spark, tmp_path, monkeypatch):
    original_write_csv = outputs.write_csv
    monkeypatch.setattr(
        outputs,
        "write_csv",
        lambda df, path: original_write_csv(df.replace("Hub 1", "Hub 1 "), path),
    )
    with pytest.raises(export.ExportMismatchError, match="warehouses"):
        export.export_star(make_star_schema(spark, [make_shipment(1)]), str(tmp_path))
    assert Output(spark, str(tmp_path)).version == 0


def test_month_reload_and_read_touch_only_target_partition(spark, tmp_path):
    def make_shipments_df(*days):
        return make_dataframe(
            spark,
            "shipments",
            [make_shipment(n, day=day) for n, day in enumerate(days)],
        )

    def read_date_range(start=date.min, end=date.max):
        return read_shipments(spark, output_dir, (start, end))

    output_dir = str(tmp_path)
    february = date(2026, 2, 14)
    monthly_fact.write_partitioned_by_month(
        make_shipments_df("2026-01-31", "2026-02-01", "2026-03-01"), output_dir
    )
    other_month_files = {
        path for path in read_date_range().inputFiles() if "2026-02-01" not in path
    }
    with stopped_before_publishing():
        monthly_fact.reload_month(make_shipments_df("2026-02-02"), output_dir, february)
    assert read_date_range().count() == 3

    monthly_fact.reload_month(
        make_shipments_df("2026-01-01", "2026-02-02", "2026-02-28"),
        output_dir,
        february,
    )
    late_february_df = read_date_range(february, date(2026, 2, 28))
    assert collect_tuples(late_february_df, "shipment_date") == [("2026-02-28",)]
    assert (
        set(read_date_range().inputFiles()) - set(late_february_df.inputFiles())
        == other_month_files
    )

    monthly_fact.reload_month(make_shipments_df(), output_dir, february)
    assert set(read_date_range().inputFiles()) == other_month_files


def test_export_to_same_path_overwrites_previous_export(spark, tmp_path):
    for shipment_id in (1, 2):
        dimensions = {"warehouses": [warehouse()], "customers": [customer()]}
        star_dir = write_tables(
            tmp_path / f"star{shipment_id}",
            shipments=[make_shipment(shipment_id)],
            **dimensions,
        )
        exported_df = export.run_flat_file_export(
            spark, star_dir, address=f"{tmp_path}/flat"
        )
        assert collect_tuples(exported_df, "shipment_id") == [(shipment_id,)]


def test_line_break_in_name_cannot_inject_customer_row(spark, tmp_path):
    # A synthetic multiline name whose middle line parses as a separate customer record.
    customers = [customer(1, "A\n99,Ghost,Retail,South\nB"), customer(2)]
    tables = {"bookings": [make_booking(1, customer_id=2)], "warehouses": [warehouse()]}
    raw_dir = write_tables(tmp_path / "raw", customers=customers, **tables)
    reconciliation_df = run_bookings_to_star(spark, raw_dir, str(tmp_path)).where(
        "target = 'customers'"
    )
    assert sorted(collect_tuples(reconciliation_df, "outcome", "lines")) == [
        ("line_break", 1),
        ("loaded", 1),
    ]
    assert collect_tuples(
        Output(spark, f"{tmp_path}/star").read("customers"), "customer_id"
    ) == [(2,)]
    rejected_df = Output(spark, f"{tmp_path}/set_aside").read("customers")
    assert collect_tuples(rejected_df, "customer_id", "reason") == [(1, "line_break")]
