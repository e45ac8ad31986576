"""Tests for the CLI, including jobs chained through their output directories."""

import pytest

from freightloom.catalog import get_jobs
from freightloom.cli import main
from freightloom.sources.outputs import Output
from tests.builders import (
    make_booking,
    calendar_day,
    csv_text,
    customer,
    make_message,
    make_shipment,
    collect_tuples,
    warehouse,
    write_tables,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    days = ["2026-03-02", "2026-03-09"]
    return write_tables(
        tmp_path / "input",
        shipments=[
            make_shipment(shipment_id, day=day) for shipment_id, day in enumerate(days)
        ],
        warehouses=[warehouse()],
        customers=[customer()],
        date_dim=map(calendar_day, days),
        bookings=[
            make_booking(booking_id, shipment_date=days[0])
            for booking_id in (11, 12, 13)
        ],
        shipment_feed=[make_message(1, "2026-03-06", make_shipment(13, "Delayed"))],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text()
    assert [name for name in get_jobs() if f"`{name}`" not in readme] == []


def test_prints_job_result(data_dir, capsys):
    main(["on_time_by_warehouse", data_dir])
    assert "Hub 1" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, data_dir, tmp_path):
    result_path = str(tmp_path / "summary")
    main(
        [
            "warehouse_period_summary",
            data_dir,
            "--start",
            "2026-03-03",
            "--save-to",
            result_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(result_path), "total_shipments") == [(1,)]


def test_job_publishes_to_output_dir(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "reports")
    main(
        [
            "kpi_report_run",
            data_dir,
            "--output-dir",
            output_dir,
            "--names",
            "monthly_trend",
        ]
    )
    output = Output(spark, output_dir)
    assert "monthly_trend" in output and "top_customers" not in output


def test_chained_jobs_read_upstream_output(spark, data_dir, tmp_path, capsys):
    csv_dir, star_dir, merged_dir, flat_dir = (
        str(tmp_path / name) for name in ("csv", "star", "merged", "flat")
    )
    main(["prepare_shipments", data_dir, "--output-dir", csv_dir])
    main(["star_bulk_load", csv_dir, "--output-dir", star_dir])
    main(["shipment_upsert", f"{star_dir},{data_dir}", "--output-dir", merged_dir])
    main(["flat_file_export", f"{merged_dir},{star_dir}", "--output-dir", flat_dir])
    status_counts = collect_tuples(get_jobs()["status_breakdown"](spark, flat_dir))
    assert status_counts[:2] == [(1, "Delivered", 2), (2, "Delayed", 1)]

    main(["tables", flat_dir])
    assert f"{flat_dir}/data/flat_file-" in capsys.readouterr().out


def test_single_csv_files_can_be_loaded_and_queried_with_sql(spark, tmp_path, capsys):
    tables = {
        "warehouses": [warehouse()],
        "customers": [customer()],
        "date_dim": [calendar_day("2026-03-02")],
        "shipments": [make_shipment(1, "In Transit", revenue="123.45")],
    }
    for name, rows in tables.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(csv_text(rows)))
    main(
        [
            "star_bulk_load",
            str(tmp_path),
            "--output-dir",
            f"{tmp_path}/star",
            "--rows",
            "0",
        ]
    )
    main(
        [
            "sql",
            f"{tmp_path}/star",
            "SELECT * FROM delivery_status_summary(region => 'South')",
        ]
    )
    assert "123.45" in capsys.readouterr().out


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table shipments"):
        main(["status_counts", str(tmp_path)])
