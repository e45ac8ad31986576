"""Tests for rounding, sums, labels and CSV parsing against exact arithmetic and ``csv.writer``."""

import csv
import io
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from freightloom.functions import labels
from freightloom.functions.arithmetic import money_sum, rounded_ratio
from freightloom.functions.csv_fields import split_fields
from tests.builders import make_dataframe, numbered_lines, make_shipment, collect_tuples

MAX_AMOUNT = Decimal("9999999999.99")
AMOUNTS = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2) | st.integers(-8, 8).map(
    Decimal
)
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def amounts(spark, pairs):
    return make_dataframe(
        spark, "shipments", [make_shipment(0, profit=a, revenue=b) for a, b in pairs]
    )


@batch_settings
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20))
@example([(Decimal(a), Decimal(b)) for a in (1, 3, -1, -3, 0) for b in (20, -20, 0)])
@example([(Decimal("499999999.99"), MAX_AMOUNT), (MAX_AMOUNT, Decimal("0.01"))])
def test_rounded_ratio_is_exact_without_double_rounding(spark, pairs):
    def compute_expected(a, b):
        tenths = Fraction(a) * 10 / Fraction(b)
        half_up = int(abs(tenths) + Fraction(1, 2)) * (1 if tenths > 0 else -1)
        return Decimal(half_up) / 10, Decimal(round(tenths)) / 10

    ratio_cols = [
        rounded_ratio("profit_inr", "freight_revenue_inr", 1, ties_to_even=e)
        for e in (0, 1)
    ]
    rounded = [tuple(row) for row in amounts(spark, pairs).select(ratio_cols).collect()]
    assert rounded == [compute_expected(a, b) if b else (None, None) for a, b in pairs]


@batch_settings
@given(st.lists(AMOUNTS | st.none()))
def test_money_sum_is_exact(spark, values):
    total = (
        amounts(spark, [(value, 0) for value in values])
        .agg(money_sum("profit_inr"))
        .first()[0]
    )
    assert total == sum(filter(None, values))


def test_money_sum_supports_totals_beyond_64_bits(spark):
    df = spark.range(10**7).select(lit(MAX_AMOUNT).alias("amount"))
    assert df.agg(money_sum("amount")).first()[0] == MAX_AMOUNT * 10**7


def test_rupee_labels_round_half_to_even_without_negative_zero(spark):
    df = amounts(spark, [(a, 0) for a in ("1234567.50", "2.50", "-0.40", "-1000.51")])
    assert collect_tuples(df.select(labels.format_rupees("profit_inr"))) == [
        ("INR 1,234,568",),
        ("INR 2",),
        ("INR 0",),
        ("INR -1,001",),
    ]


def test_customer_labels_are_zero_padded_but_not_truncated(spark):
    df = make_dataframe(
        spark,
        "shipments",
        [make_shipment(0, customer=customer_id) for customer_id in (7, -5, 12345)],
    )
    actual = collect_tuples(df.select(labels.customer_label("customer_id")))
    assert actual == [("Customer_007",), ("Customer_-05",), ("Customer_12345",)]


def parse_fields(spark, lines):
    df = make_dataframe(spark, "shipments_csv", numbered_lines("a.csv", lines))
    return [row[0] for row in df.select(split_fields(col("line"))).collect()]


@batch_settings
@given(st.lists(st.lists(st.text('a ,"\\📦', max_size=6), min_size=1), min_size=10))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert parse_fields(spark, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic malformed lines; the long one would overflow a backtracking regex engine.
    malformed = ['"open', 'in"side', '"a"b', ' "a"', '"a""', 'a,"' + 'x""' * 100_000]
    assert parse_fields(spark, malformed) == [None] * len(malformed)
