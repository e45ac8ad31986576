"""Tests that change feeds produce the same tables regardless of order, batching or crashes."""

import csv
from operator import itemgetter

import pytest

from freightloom.plans.changes import history, merge
from freightloom.plans.changes.monthly_totals import (
    TOTALS_TABLE,
    refresh_monthly_totals,
)
from freightloom.plans.changes.refresh import refresh_dashboard
from freightloom.schemas import CUSTOMERS, SHIPMENTS
from freightloom.sources.outputs import Output
from freightloom.sources.tables import read_star, read_table
from tests.builders import (
    customer,
    make_dataframe,
    make_message,
    make_shipment,
    make_star_schema,
    collect_tuples,
)
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.stops import stopped_before_publishing


def apply_out_of_order(apply_batch, feed):
    """Apply overlapping batches of the feed with a crash in between and return the last result."""
    apply_batch(feed.where("feed_id % 3 != 0"))
    with stopped_before_publishing():
        apply_batch(feed)
    return apply_batch(feed.where("feed_id % 3 != 1"))


def test_shipment_upsert_is_independent_of_feed_order(spark, awkward_dir, tmp_path):
    star = read_star(spark, awkward_dir)
    output_dir = str(tmp_path)
    merged = apply_out_of_order(
        lambda feed: merge.merge_shipments(
            star.shipments, feed, vars(star), output_dir
        ),
        read_table(spark, awkward_dir, "shipment_feed"),
    )
    assert_matches_sql(merged, "shipment_upsert", awkward_dir)
    rejected = merge.get_rejected_messages_table(
        Output(spark, output_dir), SHIPMENTS
    ).read()
    actual = rejected.select("feed_id", "shipment_id", "failed_rules")
    assert_matches_sql(actual, "feed_quarantine", awkward_dir)


def test_customer_upsert_is_independent_of_feed_order(spark, awkward_dir, tmp_path):
    customers = read_table(spark, awkward_dir, "customers")
    output_dir = str(tmp_path)
    merged = apply_out_of_order(
        lambda feed: merge.merge_customers(customers, feed, output_dir),
        read_table(spark, awkward_dir, "customer_feed"),
    )
    assert_matches_sql(merged, "customer_upsert", awkward_dir)
    rejected = collect_tuples(
        merge.get_rejected_messages_table(Output(spark, output_dir), CUSTOMERS).read(),
        "feed_id",
    )
    assert len(rejected) == len(set(rejected)) > 0


def test_monthly_totals_match_full_recompute_for_out_of_order_feed(
    spark, awkward_dir, tmp_path
):
    shipments = read_table(spark, awkward_dir, "shipments")
    totals = apply_out_of_order(
        lambda feed: refresh_monthly_totals(shipments, feed, str(tmp_path)),
        read_table(spark, awkward_dir, "shipment_feed"),
    )
    assert_matches_sql(totals, "monthly_totals_refresh", awkward_dir)


def test_ship_date_change_drops_empty_month_and_skips_unaffected_partitions(
    spark, tmp_path
):
    def refresh(*messages):
        feed = make_dataframe(spark, "shipment_feed", messages)
        totals = refresh_monthly_totals(shipments, feed, str(tmp_path))
        return totals, Output(spark, str(tmp_path)).folders(TOTALS_TABLE)["2026-01-01"]

    shipments = make_dataframe(
        spark, "shipments", [make_shipment(n, day=f"2026-0{n}-15") for n in (1, 2, 3)]
    )
    _, january_before = refresh()
    totals, january_after = refresh(
        make_message(1, "2026-04-01", make_shipment(2, day="2026-03-01"))
    )
    assert sorted(collect_tuples(totals, "ship_month", "shipments")) == [
        ("2026-01-01", 1),
        ("2026-03-01", 2),
    ]
    assert january_after == january_before


def test_totals_are_correct_when_feed_is_already_merged_into_fact_table(
    spark, tmp_path
):
    initial_rows = [
        make_shipment(1),
        make_shipment(2, day="2026-02-10"),
        make_shipment(3, day="2026-01-10"),
    ]
    updates = [
        make_shipment(1, revenue=500),
        make_shipment(2),
        make_shipment(4, day="2026-01-10", revenue=7),
    ]
    star = make_star_schema(spark, initial_rows)
    totals_dir = f"{tmp_path}/totals"
    messages = [
        make_message(feed_id, "2026-04-01", row) for feed_id, row in enumerate(updates)
    ]
    feed = make_dataframe(spark, "shipment_feed", messages)
    refresh_monthly_totals(star.shipments, feed.limit(0), totals_dir)
    merged = merge.merge_shipments(
        star.shipments, feed, vars(star), f"{tmp_path}/merged"
    )
    totals = refresh_monthly_totals(merged, feed, totals_dir)
    assert sorted(
        collect_tuples(totals, "ship_month", "shipments", "total_revenue")
    ) == [
        ("2026-01-01", 2, "107.00"),
        ("2026-03-01", 2, "600.00"),
    ]
    plan = get_physical_plan(read_table(spark, f"{tmp_path}/merged", "shipments"))
    assert "Exchange" not in plan and "Join" not in plan


def test_refresh_applies_both_feeds_to_flat_file_at_export_path(spark, tmp_path):
    def refresh():
        feeds = make_dataframe(
            spark, "customer_feed", customer_updates
        ), make_dataframe(spark, "shipment_feed", shipment_updates)
        refresh_dashboard(star, *feeds, f"{tmp_path}/star", f"{tmp_path}/flat")

    def read_exported_rows():
        files = (
            path.read_text().splitlines() for path in (tmp_path / "flat").rglob("*.csv")
        )
        rows = (row for lines in files for row in csv.DictReader(lines))
        return sorted(
            map(itemgetter("shipment_id", "customer_name", "on_time_flag"), rows)
        )

    star = make_star_schema(
        spark, [make_shipment(1), make_shipment(2, customer=2)], customers=[customer(1)]
    )
    customer_updates = [
        make_message(n, "2026-04-01", customer(n, f"New {n}")) for n in (1, 2)
    ]
    shipment_updates = [
        make_message(n, "2026-04-01", make_shipment(n, "In Transit", customer=n - 1))
        for n in (3, 4)
    ]
    with stopped_before_publishing(after=1):
        refresh()
    assert read_exported_rows() == [("1", "Shop 1", "1")]
    for _ in range(2):
        refresh()
        assert read_exported_rows() == [
            ("1", "New 1", "1"),
            ("2", "New 2", "1"),
            ("3", "New 2", ""),
        ]


@pytest.fixture
def moves(spark):
    changes = [
        (5, "2026-03-04 00:00", "Retail"),
        (1, "2026-03-02 23:59", "Enterprise"),
        (2, "2026-03-02 23:59", "Wholesale"),
        (3, "2026-03-03 08:00", "Wholesale"),
        (4, "2026-03-03 09:00", None),
    ]
    messages = [
        make_message(feed_id, ts, customer(1, segment=s)) for feed_id, ts, s in changes
    ]
    return make_dataframe(spark, "customer_feed", messages)


def test_customer_history_adds_version_only_when_attributes_change(moves):
    versions = history.build_customer_history(moves).orderBy("version")
    assert collect_tuples(
        versions, "version", "customer_segment", "valid_from", "valid_to"
    ) == [
        (1, "Wholesale", "2026-03-02 23:59:00", "2026-03-04 00:00:00"),
        (2, "Retail", "2026-03-04 00:00:00", None),
    ]


def test_shipment_uses_segment_as_of_end_of_ship_date(spark, moves):
    rows = [
        make_shipment(day, day=f"2026-03-0{day}", revenue=10**day)
        for day in (1, 2, 3, 4)
    ]
    totals = history.segment_revenue_as_shipped(
        make_dataframe(spark, "shipments", rows),
        make_dataframe(spark, "customers", [customer()]),
        moves,
    )
    assert sorted(
        collect_tuples(totals, "customer_segment", "reassigned", "total_revenue")
    ) == [
        ("Retail", 0, "10010.00"),
        ("Wholesale", 2, "1100.00"),
    ]
