"""Test that each kind of invalid record fails exactly the expected data quality rules."""

import pytest

from freightloom.plans.quality import replay
from freightloom.plans.quality.incoming import screen_shipment_feed
from freightloom.plans.quality.namesakes import audit_duplicate_names
from freightloom.plans.quality.star_audit import audit_all_rules, audit_foreign_keys
from freightloom.sources.outputs import Output
from tests.builders import (
    customer,
    make_dataframe,
    make_message,
    make_shipment,
    make_star_schema,
    collect_tuples,
)
from tests.stops import stopped_before_publishing

# Synthetic field overrides, each paired with the rules it violates.
VIOLATION_CASES = [
    ({}, []),
    ({"flag": None, "actual": 0, "value": 0}, []),
    ({"shipment_id": None}, ["not_null"]),
    ({"delivery_status": None, "customer": None, "cost": None}, ["not_null"]),
    ({"delivery_status": "delivered"}, ["delivery_date_logic", "status_domain"]),
    ({"delivery_status": "Cancelled"}, ["delivery_date_logic"]),
    ({"delivery_date": None}, ["delivery_date_logic"]),
    ({"planned": 0}, ["value_range"]),
    ({"cost": "-0.01", "revenue": None}, ["not_null", "value_range"]),
    ({"warehouse": 9}, ["unknown_warehouse"]),
    ({"customer": 9}, ["unknown_customer"]),
    ({"delivery_date": "2031-01-01"}, ["unknown_date"]),
]


def test_deduplicated_messages_are_accepted_or_quarantined_with_all_failed_rules(
    spark, tmp_path
):
    messages = [
        make_message(n, "2026-03-05", make_shipment(1, **overrides))
        for n, (overrides, _) in enumerate(VIOLATION_CASES)
    ]
    feed_df = make_dataframe(spark, "shipment_feed", messages * 2)
    star = make_star_schema(spark, [make_shipment(1)])
    for _ in range(2):
        output = screen_shipment_feed(feed_df, vars(star), str(tmp_path))
    assert sorted(collect_tuples(output.read("accepted"), "feed_id")) == [(0,), (1,)]
    assert sorted(
        collect_tuples(output.read("quarantine"), "feed_id", "failed_rules")
    ) == [
        (feed_id, rules) for feed_id, (_, rules) in enumerate(VIOLATION_CASES) if rules
    ]


@pytest.mark.parametrize(
    "shipments, customers, expected",
    [
        ([make_shipment(1), make_shipment(2, "In Transit")], [customer()], {}),
        (
            [
                make_shipment(1),
                make_shipment(1),
                make_shipment(None),
                make_shipment(2, customer=9, margin="25.01"),
            ],
            [customer(1, "n" * 101), customer(2, segment="retail")],
            dict.fromkeys(
                [
                    "shipment_id_unique",
                    "shipment_id_required",
                    "customer_id_exists",
                    "bad_margin",
                ]
                + ["customer_name_length", "segment_domain"],
                1,
            ),
        ),
    ],
    ids=["sound", "faulty"],
)
def test_full_audit_reports_exactly_the_expected_violations(
    spark, shipments, customers, expected
):
    report_df = audit_all_rules(make_star_schema(spark, shipments, customers=customers))
    assert (
        dict(collect_tuples(report_df.where("violations > 0"), "rule", "violations"))
        == expected
    )


def test_names_differing_only_in_unicode_form_or_case_are_duplicates(spark):
    customers = [
        customer(1, "Caf\u00e9"),
        customer(2, "cafe\u0301"),
        customer(3, "Cafe"),
    ]
    star = make_star_schema(spark, [], customers=customers)
    duplicates_df = audit_duplicate_names(star.warehouses, star.customers)
    assert sorted(collect_tuples(duplicates_df, "id", "namesakes", "spellings")) == [
        (1, 2, 2),
        (2, 2, 2),
    ]


def test_quarantined_message_is_released_once_for_late_arriving_customer(
    spark, tmp_path
):
    def open_output():
        return Output(spark, str(tmp_path))

    def replay_with_customer_updates(*days):
        customer_updates = [
            make_message(day, f"2026-03-0{day}", customer(2)) for day in days
        ]
        invalid_update = make_message(0, "2026-03-01", customer(3, segment="Other"))
        replay.release_messages(
            open_output(),
            make_dataframe(spark, "customer_feed", [*customer_updates, invalid_update]),
        )
        return sorted(
            collect_tuples(
                replay.get_replay_outcomes(open_output()),
                "feed_id",
                "outcome",
                "released_at",
            )
        )

    rows = [
        *(make_shipment(n, customer=n) for n in (1, 2, 3)),
        make_shipment(4, "Lost", customer=2),
    ]
    feed_df = make_dataframe(
        spark,
        "shipment_feed",
        [make_message(r["shipment_id"], "2026-03-05", r) for r in rows],
    )
    dimensions = vars(make_star_schema(spark, [make_shipment(1)]))
    replay.ingest_messages(open_output(), feed_df.union(feed_df), dimensions)
    with stopped_before_publishing():
        replay_with_customer_updates(9)
    unreleased = [(3, "waiting", None), (4, "rejected", None)]
    assert replay_with_customer_updates(9, 8) == [
        (2, "released", "2026-03-08 00:00:00"),
        *unreleased,
    ]
    replay.ingest_messages(open_output(), feed_df, dimensions)
    assert replay_with_customer_updates(1) == [
        (2, "released", "2026-03-05 00:00:00"),
        *unreleased,
    ]
    assert (
        sorted(collect_tuples(open_output().read("accepted")))
        == collect_tuples(feed_df)[:2]
    )


def test_duplicate_dimension_keys_do_not_double_count_shipments(spark):
    shipments = [
        make_shipment(1),
        make_shipment(2, customer=9),
        make_shipment(3, "In Transit", customer=9),
    ]
    star = make_star_schema(
        spark, shipments, customers=[customer(1), customer(1), customer(2)]
    )
    assert sorted(collect_tuples(audit_foreign_keys(star))) == [
        ("customer_id", 3, 2, 1),
        ("delivery_date", 2, 0, 0),
        ("shipment_date", 3, 0, 0),
        ("warehouse_id", 3, 0, 0),
    ]
