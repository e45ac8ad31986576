"""Boundary tests for the customer and warehouse reports, with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from freightloom.plans.customers import activity, ranking
from freightloom.plans.warehouses import daily, scorecards
from tests.builders import (
    calendar_day,
    customer,
    make_dataframe,
    make_shipment,
    make_star_schema,
    collect_tuples,
)

TODAY = date(2026, 3, 31)


def shipped(spark, days_ago_by_customer):
    rows = [
        make_shipment(0, "Cancelled", customer=customer_id, day=TODAY - timedelta(days))
        for customer_id, days_ago in days_ago_by_customer.items()
        for days in days_ago
    ]
    star = make_star_schema(spark, rows, customers=map(customer, days_ago_by_customer))
    return star.customers, star.shipments


def test_customer_becomes_inactive_on_day_31(spark):
    inactive = activity.inactive_customers(
        *shipped(spark, {1: [0], 2: [30], 3: [31], 4: []})
    )
    assert sorted(collect_tuples(inactive, "customer_name")) == [
        ("Shop 3",),
        ("Shop 4",),
    ]


def test_inactive_period_requires_32_day_gap_between_shipments(spark):
    periods = activity.find_customer_inactive_periods(
        *shipped(spark, {1: [0, 31, 63], 2: [31], 3: []})
    )
    assert sorted(collect_tuples(periods)) == [
        (1, "2026-02-27", "2026-02-27", 1, False),
        (2, "2026-03-31", "2026-03-31", 1, True),
    ]


def test_tied_customers_share_rank_and_cumulative_profit(spark):
    rows = [
        make_shipment(n, customer=n, profit=profit)
        for n, profit in enumerate([60, 30, 30, -20])
    ]
    star = make_star_schema(spark, rows, customers=map(customer, range(5)))
    ranked = ranking.rank_customers_by_profit(star.customers, star.shipments).orderBy(
        "customer_id"
    )
    expected = [(1, 60), (2, 120), (2, 120), (5, 100), (4, 120)]
    assert collect_tuples(ranked, "rnk", "cumulative_pct") == expected


def test_shipment_is_open_from_ship_date_through_day_before_delivery(spark):
    rows = [
        make_shipment(1, day="2026-03-02", delivery_date="2026-03-04", value=1),
        make_shipment(2, day="2026-03-02", delivery_date="2026-03-02", value=10),
        make_shipment(3, "In Transit", day="2020-01-01", value=100),
        make_shipment(4, "Cancelled", value=1000),
    ]
    star = make_star_schema(
        spark, rows, date_dim=[calendar_day(f"2026-03-0{n}") for n in (1, 3, 4)]
    )
    series = daily.daily_open_shipments(star.shipments, star.warehouses, star.date_dim)
    assert collect_tuples(series.orderBy("date"), "open_value") == [
        ("100.00",),
        ("101.00",),
        ("100.00",),
    ]


def test_smoothed_volume_matches_ewma_recurrence_over_decades(spark):
    counts = {
        offset: 1 + offset % 5 for offset in [0, *range(505, 520), 1023, 1024, 9000]
    }
    days = [
        date(2000, 1, 1) + timedelta(offset)
        for offset, n in counts.items()
        for _ in range(n)
    ]
    shipments = make_dataframe(
        spark, "shipments", [make_shipment(0, day=day) for day in days]
    )
    series = daily.smoothed_daily_volume(shipments)
    expected = [counts[0]]
    for offset in range(1, 9001):
        expected.append(0.2 * counts.get(offset, 0) + 0.8 * expected[-1])
    smoothed = [row.smoothed_volume for row in series.orderBy("date").collect()]
    assert smoothed == pytest.approx(expected, rel=1e-12, abs=1e-30)


def test_percentiles_use_nearest_rank_method(spark):
    rows = [make_shipment(0, actual=days) for days in [1, 1, 1, 1, 2, 3, 3, 3, 4, 9]]
    report = scorecards.compute_transit_percentiles(
        make_dataframe(spark, "shipments", rows)
    )
    assert collect_tuples(report) == [(1, "2026-03-01", 10, "2.0", "4.0", "9.0", "9.0")]
