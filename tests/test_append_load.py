"""Tests for incremental CSV loads into an existing star schema, including crash recovery."""

import pytest

from freightloom.plans.loading.append_load import run_star_append_load
from freightloom.plans.loading.bulk_load import quarantine
from freightloom.sources.outputs import Output
from freightloom.streaming.ingest import run_stream_csv_folder_load
from tests.builders import (
    calendar_day,
    csv_text,
    customer,
    make_shipment,
    make_star_schema,
    collect_tuples,
)
from tests.stops import stopped_before_publishing


@pytest.fixture
def star_dir(spark, tmp_path):
    """Publish a star schema containing shipment 1 for customer 1 and return its path."""
    output = Output(spark, f"{tmp_path}/star")
    output.replace_all(vars(make_star_schema(spark, [make_shipment(1)])))
    output.publish()
    return f"{tmp_path}/star"


def delivery(csv_dir, **tables):
    csv_dir.mkdir()
    for name, rows in tables.items():
        (csv_dir / f"{name}.csv").write_text("\n".join(csv_text(rows)))
    return str(csv_dir)


def test_append_validates_against_existing_and_incoming_rows(spark, tmp_path, star_dir):
    def append(run_id):
        load_summary = run_star_append_load(spark, csv_dir, star_dir, run_id)
        return sorted(
            collect_tuples(
                load_summary.where("target = 'shipments'").drop("target", "file_name")
            )
        )

    rows = [
        make_shipment(1),
        make_shipment(2, customer=3),
        make_shipment(2, customer=2, revenue=7),
        make_shipment(2),
    ]
    csv_dir = delivery(
        tmp_path / "monday", shipments=rows, customers=[customer(1), customer(2)]
    )
    existing_files = set(Output(spark, star_dir).read("shipments").inputFiles())
    with stopped_before_publishing():
        append("monday")
    assert Output(spark, star_dir).read("customers").count() == 1

    expected = [
        ("appended", 1, "7.00"),
        ("duplicate_key", 2, None),
        ("foreign_key", 1, None),
    ]
    assert append("monday") == append("monday") == [*expected, ("kept", 1, "100.00")]
    assert quarantine(Output(spark, star_dir)).count() == 4
    assert append("resent") == [
        ("duplicate_key", 3, None),
        expected[2],
        ("kept", 2, "107.00"),
    ]
    assert existing_files < set(Output(spark, star_dir).read("shipments").inputFiles())


def test_appends_rows_staged_by_streaming_ingest(spark, tmp_path, star_dir):
    rows = [make_shipment(2, day="2026-03-03"), make_shipment(3, "Lost")]
    csv_dir = delivery(
        tmp_path / "in", shipments=rows, date_dim=[calendar_day("2026-03-03")]
    )
    run_stream_csv_folder_load(spark, csv_dir, f"{tmp_path}/staged")
    run_star_append_load(spark, csv_dir, star_dir, staging_dir=f"{tmp_path}/staged")
    output = Output(spark, star_dir)
    assert sorted(collect_tuples(output.read("shipments"), "shipment_id")) == [
        (1,),
        (2,),
    ]
    assert collect_tuples(quarantine(output), "line_no", "reason") == [(3, "check")]
