"""Test that streaming results are independent of ordering, batching, duplicates and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from freightloom.schemas import SHIPMENTS
from freightloom.sources.csv_lines import stream_lines
from freightloom.sources.outputs import Output
from freightloom.sources.tables import read_table
from freightloom.streaming import ingest, monitors, runner, shipments, warehouses
from freightloom.streaming.feed import stream_feed
from tests import awkward_data
from tests.builders import (
    csv_text,
    customer,
    append_input_file,
    make_message,
    make_shipment,
    collect_tuples,
    warehouse,
)
from tests.comparison import assert_matches_sql
from tests.stops import stopped_before_publishing

FEED_JOBS = {
    "stream_detail_ingest": ingest.ingest_detail,
    "stream_latest_status": shipments.track_latest_status,
    "stream_dispatch_to_delivery": shipments.match_arrivals,
    "stream_overdue_alerts": shipments.raise_overdue_alerts,
    "stream_hourly_status_counts": monitors.count_hourly_statuses,
    "stream_sliding_delay_rate": monitors.track_delay_rate,
    "stream_warehouse_kpis": warehouses.track_warehouse_kpis,
    "stream_dispatch_waves": warehouses.track_dispatch_waves,
}


@pytest.fixture
def session(spark):
    """Return a session with few state partitions, since every batch loads and saves each one."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def catch_up(session, tmp_path):
    """Return a helper that writes one file per message list and runs a job, one file per batch."""

    def run(job, *batches):
        for messages in batches:
            append_input_file(tmp_path, "shipment_feed", messages)
        feed = stream_feed(session, str(tmp_path), files_per_batch=1)
        return job(feed, output_dir=str(tmp_path / "output"))

    return run


@pytest.mark.parametrize("name", FEED_JOBS)
def test_out_of_order_batches_match_reference_sql_after_restart(
    name, session, awkward_dir, catch_up
):
    job = FEED_JOBS[name]
    messages = awkward_data.tables()["shipment_feed"]
    if job is ingest.ingest_detail:
        job = partial(job, read_dimension=partial(read_table, session, awkward_dir))
    with stopped_before_publishing(after=1):
        catch_up(job, messages[0::3], messages[1::3])
    assert_matches_sql(catch_up(job, messages[2::3]), name, awkward_dir)


def test_batch_published_before_failure_is_not_reapplied(catch_up, monkeypatch):
    def publish_then_fail(output):
        original_publish(output)
        raise OSError("simulated stop")

    dispatch = make_message(1, "2026-03-02", make_shipment(1, "In Transit"))
    messages = [dispatch, make_message(2, "2026-03-03", make_shipment(1))]
    original_publish = Output.publish
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Output, "publish", publish_then_fail)
        catch_up(shipments.match_arrivals, messages)
    assert collect_tuples(catch_up(shipments.match_arrivals, messages)) == [
        (1, 2, 1, "Delivered", 24.0)
    ]


def test_appended_parts_are_compacted_at_merge_threshold(
    session, tmp_path, catch_up, monkeypatch
):
    monkeypatch.setattr(runner, "PARTS_PER_MERGE", 2)
    dispatch_batch = [make_message(0, "2026-03-01", make_shipment(1, "In Transit"))]
    arrival_batches = (
        [make_message(day, f"2026-03-0{day}", make_shipment(1))] for day in (2, 3, 4, 5)
    )
    transits_df = catch_up(shipments.match_arrivals, dispatch_batch, *arrival_batches)
    assert sorted(collect_tuples(transits_df, "elapsed_hours")) == [
        (24,),
        (48,),
        (72,),
        (96,),
    ]
    assert len(Output(session, str(tmp_path / "output")).folders("transits")) == 2


def test_overdue_alert_is_raised_after_deadline_and_retracted_by_late_message(catch_up):
    def send_and_collect_alerts(*args):
        return collect_tuples(
            catch_up(shipments.raise_overdue_alerts, [make_message(*args)])
        )

    assert (
        send_and_collect_alerts(
            1, "2026-03-02 08:00", make_shipment(1, "In Transit", planned="2.1")
        )
        == []
    )
    assert send_and_collect_alerts(2, "2026-03-05 08:01", make_shipment(None)) == [
        (1, 1, "2026-03-05 08:00:00", None)
    ]
    assert send_and_collect_alerts(3, "2026-03-05 08:00", make_shipment(1)) == []


def test_late_dispatch_merges_two_waves(catch_up):
    def send_and_collect_wave_sizes(*times):
        messages = [
            make_message(int(t[-2:]), f"2026-03-02 {t}", make_shipment(1, "In Transit"))
            for t in times
        ]
        return sorted(
            collect_tuples(
                catch_up(warehouses.track_dispatch_waves, messages), "messages"
            )
        )

    assert send_and_collect_wave_sizes("08:10", "09:09") == [(1,), (1,)]
    assert send_and_collect_wave_sizes("08:40") == [(3,)]


def test_hourly_counts_include_late_messages_and_exclude_duplicates(catch_up):
    duplicated = make_message(1, "2026-03-02 08:00", make_shipment(1))
    next_month = make_message(2, "2026-04-02 08:00", make_shipment(2))
    received_late = make_message(
        3, "2026-03-02 08:30", make_shipment(3), received_at="2026-04-02 09:00"
    )
    in_late_file = make_message(4, "2026-03-02 08:40", make_shipment(4))
    batches = [
        [duplicated, next_month],
        [duplicated, in_late_file],
        [duplicated, received_late],
    ]
    counts_df = catch_up(monitors.count_hourly_statuses, *batches)
    assert sorted(
        collect_tuples(counts_df, "hour_start", "messages", "late_messages")
    ) == [
        ("2026-03-02 08:00:00", 3, 1),
        ("2026-04-02 08:00:00", 1, 0),
    ]


def test_customer_dimension_is_refreshed_between_batches(session, tmp_path, catch_up):
    def read_dimension(name):
        dimension_df = read_table(session, str(tmp_path), name)
        if name == "customers":
            append_input_file(tmp_path, name, [customer(dimension_df.count() + 1)])
        return dimension_df

    append_input_file(tmp_path, "warehouses", [warehouse()])
    append_input_file(tmp_path, "customers", [customer(1)])
    batches = (
        [make_message(n, "2026-03-02", make_shipment(n, customer=2))] for n in (1, 2)
    )
    detail_df = catch_up(
        partial(ingest.ingest_detail, read_dimension=read_dimension), *batches
    )
    assert collect_tuples(detail_df, "feed_id", "customer_name") == [(2, "Shop 2")]


def test_arrival_match_window_is_fifteen_days_inclusive_for_any_start_day(catch_up):
    messages = []
    for day in range(1, 16):
        messages += [
            make_message(
                day, f"2026-03-{day:02d} 23:59:59", make_shipment(day, "In Transit")
            ),
            make_message(100 + day, f"2026-03-{day + 15} 23:59:59", make_shipment(day)),
            make_message(200 + day, f"2026-03-{day + 16} 00:00:00", make_shipment(day)),
        ]
    pairs = collect_tuples(
        catch_up(shipments.match_arrivals, messages), "arrival_feed_id", "elapsed_hours"
    )
    assert sorted(pairs) == [(100 + day, 360) for day in range(1, 16)]


def test_join_prunes_same_shipment_messages_far_apart_in_time(catch_up, monkeypatch):
    def grid_join_spy(*args):
        pairs_df = original_grid_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    pair_counts = []
    original_grid_join = shipments.grid_join
    monkeypatch.setattr(shipments, "grid_join", grid_join_spy)
    dispatches = [
        make_message(n, "2026-01-02", make_shipment(1, "In Transit"))
        for n in range(500)
    ]
    arrivals = [
        make_message(n, "2026-03-02", make_shipment(1)) for n in range(500, 1000)
    ]
    assert catch_up(
        shipments.match_arrivals, dispatches + arrivals
    ).isEmpty() and pair_counts == [0]


def test_stream_output_is_empty_until_first_input_file(tmp_path, catch_up):
    (tmp_path / "shipment_feed.parquet").mkdir()
    assert catch_up(warehouses.track_warehouse_kpis).isEmpty()
    kpis_df = catch_up(
        warehouses.track_warehouse_kpis,
        [make_message(1, "2026-03-05", make_shipment(1))],
    )
    assert collect_tuples(kpis_df) == [(1, 1, 0, "100.00", "25.00", 100.0)]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    session, tmp_path, catch_up
):
    def wait_for_shipment_count(batch_id):
        deadline = time.monotonic() + 120
        while (output := Output(session, str(tmp_path / "output"))).notes.get(
            "batch"
        ) != batch_id:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)
        return warehouses.warehouse_kpis(output).first().shipments

    job = partial(warehouses.track_warehouse_kpis, interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            catch_up, job, [make_message(1, "2026-03-05", make_shipment(1))]
        )
        try:
            assert wait_for_shipment_count(0) == 1
            append_input_file(
                tmp_path,
                "shipment_feed",
                [make_message(2, "2026-03-05", make_shipment(2))],
            )
            assert wait_for_shipment_count(1) == 2
        finally:
            for query in session.streams.active:
                query.stop()


def test_rejects_existing_output_without_checkpoint(session, tmp_path, catch_up):
    orphaned_output = Output(session, str(tmp_path / "output"))
    orphaned_output.notes["batch"] = 4
    orphaned_output.publish()
    with pytest.raises(RuntimeError, match="no checkpoint"):
        catch_up(shipments.track_latest_status, [])


def test_csv_files_are_staged_exactly_once_across_restart(session, tmp_path):
    def write_and_ingest(name, lines):
        (tmp_path / "shipments" / name).write_text("\n".join(lines))
        line_stream = stream_lines(session, str(tmp_path), "shipments")
        return ingest.load_csv_folder(line_stream, str(tmp_path / "output"))

    # Synthetic files; the first contains an invalid value and a truncated line.
    (tmp_path / "shipments").mkdir()
    write_and_ingest(
        "a.csv", [*csv_text([make_shipment(1), make_shipment("x")]), "3,cut off"]
    )
    with stopped_before_publishing():
        write_and_ingest(
            "b.csv",
            csv_text([make_shipment(4), make_shipment(4)], reversed(SHIPMENTS.columns)),
        )
    ledger_df = write_and_ingest("c.csv", [",".join(SHIPMENTS.columns)])

    assert sorted(
        (Path(path).name, *metrics) for path, *metrics in collect_tuples(ledger_df)
    ) == [
        ("a.csv", 3, 1, 1, 1, "100.00"),
        ("b.csv", 2, 0, 0, 2, "200.00"),
        ("c.csv", 0, 0, 0, 0, "0.00"),
    ]
    output = Output(session, str(tmp_path / "output"))
    assert sorted(collect_tuples(output.read("staging"), "shipment_id")) == [
        (1,),
        (4,),
        (4,),
    ]
    assert max(collect_tuples(output.read("quarantine"), "line_no", "line")) == (
        4,
        "3,cut off",
    )
