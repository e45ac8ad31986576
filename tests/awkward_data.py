"""A small edge-case dataset for all input tables, rich in ties, extremes, nulls and duplicates.

Values are drawn from short lists so that grouping keys collide and sums cancel out or fall on
rounding boundaries. All data, including the malformed CSV lines, is synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from freightloom.functions.status import STATUSES
from freightloom.schemas import SHIPMENTS
from tests import builders

WAREHOUSE_IDS = [1, 1, 1, 2, 3, -4, 0, 99]
CUSTOMER_IDS = [7] * 12 + [-5, 0, 2**62, 404, *range(10, 30)]
STATUS_TEXTS = [*STATUSES * 4, "Delivered", "delivered", "Delayed ", "Lost", ""]
AMOUNTS = [
    "0",
    "0.01",
    "0.50",
    "2.50",
    "12.35",
    "100",
    "200",
    "400",
    "1000.50",
    "-0.40",
    "-100",
]
DAYS = ["0.1", "1.0", "1.0", "2.5", "3.0", "3.1", "7.9", "0", "-1.5"]
FIRST_DAY = date(2024, 12, 1)
SHIP_DATES = [
    *(
        FIRST_DAY + timedelta(days)
        for days in (0, 27, 28, 30, 31, 62, 63, 95, 365, 395, 396)
    ),
    *(date(2026, 3, 31) - timedelta(days) for days in (0, 1, 3, 30, 31)),
    date(2019, 2, 28),
]
NAMES = ["Twin", "Twin", "twin", "Twin ", 'A, "B"', "C:\\", "\u00e9", "e\u0301"]
NAMES += ["📦" * 100, "", "a\nb"]

BAD_FIELDS = {
    "shipment_id": [
        "7.0",
        " 7",
        "+7",
        "007",
        "-0",
        "9223372036854775808",
        "\u0667",
        "",
        '""',
    ],
    "shipment_date": [
        "2026-02-30",
        "2026-3-2",
        "0000-01-01",
        "NaT",
        "2026-03-02 ",
        "2026-03-03",
    ],
    "delivery_date": ["", "9999-12-31", '"2026-03-05"'],
    "customer_id": ["3", "404", "01", "-9223372036854775808"],
    "planned_transit_days": [
        "0.04",
        "0.05",
        "9999.95",
        "9999.94",
        "3.",
        ".5",
        "1e1",
        "NaN",
    ],
    "freight_revenue_inr": [
        '"1,234.50"',
        "1,234.50",
        "-0.004",
        "-0.005",
        "1" * 45,
        "0" * 45 + "1",
    ],
    "profit_inr": ["0." + "4" * 60, "9999999999.995", "N/A"],
    "delivery_status": [
        "x" * 20,
        "📦" * 21,
        '"Delivered"',
        'Deli"vered',
        '"open',
        '"a""b"',
        '"a"b',
    ],
    "on_time_flag": ["true", "2", "01", "", '"1"'],
}


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    random = Random(1)
    shipments = [
        _generate_shipment(random, shipment_id) for shipment_id in range(-3, 400)
    ]
    shipments.append(
        builders.make_shipment(
            2**63 - 1, value="9999999999.99", profit="-9999999999.99"
        )
    )
    calendar = [
        builders.calendar_day(FIRST_DAY + timedelta(n)) for n in range(500) if n != 31
    ]
    calendar[27]["month_name"], calendar[62]["quarter"] = "DEC-2024", 0
    shipment_versions = [
        _generate_shipment(random, random.randrange(360, 440)) for _ in range(500)
    ]
    customer_versions = [
        _generate_customer(random, random.choice(CUSTOMER_IDS)) for _ in range(150)
    ]
    return {
        "warehouses": [
            builders.warehouse(1, "Velmora Hub", "South"),
            builders.warehouse(2, "Velmora Hub", "North"),
            builders.warehouse(3, ' "East", Dock\\ ', "South", ""),
            builders.warehouse(-4, "ज़ोर Hub", "south"),
            builders.warehouse(0, "#1", "North"),
            builders.warehouse(50, "Idle Hub", "West"),
        ],
        "customers": [
            _generate_customer(random, customer_id)
            for customer_id in {*CUSTOMER_IDS, 500, 501} - {404}
        ],
        "date_dim": calendar,
        "shipments": shipments,
        "bookings": _shuffle_with_duplicates(
            random,
            [_generate_booking(random, shipment_id) for shipment_id in range(380, 680)],
        ),
        "shipment_feed": _generate_feed(random, shipment_versions, SHIP_DATES[-5:-1]),
        "customer_feed": _generate_feed(random, customer_versions, SHIP_DATES),
        **generate_csv_tables(),
    }


def generate_csv_tables() -> dict[str, list[dict]]:
    """Generate numbered CSV lines for the star schema, covering every kind of data quality error."""
    to_csv = builders.csv_text
    number_lines = builders.numbered_lines
    overrides = [
        (column, field) for column, fields in BAD_FIELDS.items() for field in fields
    ]
    malformed_lines = to_csv(
        [
            builders.make_shipment(n) | dict([override])
            for n, override in enumerate(overrides, 100)
        ]
    )
    duplicate_key_rows = [
        builders.make_shipment(n % 9, "Delayed", warehouse=n % 4, profit=n)
        for n in range(30)
    ]
    reordered_lines = to_csv(duplicate_key_rows, reversed(SHIPMENTS.columns))
    customers = [
        builders.customer(1, '"Doe, ""Jo"""'),
        builders.customer(2, "n" * 101),
        builders.customer(2),
        builders.customer(3, segment="retail"),
        builders.customer("01", "Second"),
    ]
    days = [builders.calendar_day(f"2026-03-0{day}") for day in range(1, 8)]
    days[2]["month"], days[3]["year"], days[6]["date"] = 13, 2**31, days[1]["date"]
    warehouses = [
        builders.warehouse(n, name)
        for n, name in enumerate(["", "Twin", "Twin", "Solo"])
    ]
    return {
        "warehouses_csv": number_lines("warehouses.csv", to_csv(warehouses)),
        "customers_csv": number_lines("customers.csv", to_csv(customers)),
        "date_dim_csv": number_lines("date_dim.csv", to_csv(days)),
        "shipments_csv": [
            *number_lines(
                "a.csv",
                [
                    *malformed_lines,
                    "",
                    malformed_lines[0],
                    malformed_lines[1] + ",",
                    "," * 13,
                ],
            ),
            *number_lines("b.csv", reordered_lines),
            *number_lines("Z.csv", reordered_lines[:1] + reordered_lines[20:]),
            *number_lines("headless.csv", reordered_lines[1:3], first=2),
            *number_lines("header-only.csv", reordered_lines[:1]),
            *number_lines(
                "twice-named.csv",
                [reordered_lines[0] + ",shipment_id", reordered_lines[1] + ",1"],
            ),
        ],
    }


def _generate_shipment(random: Random, shipment_id: int) -> dict:
    choice = random.choice
    shipment_date = random.choice(SHIP_DATES)
    row = builders.make_shipment(
        shipment_id,
        choice(STATUS_TEXTS),
        day=shipment_date,
        warehouse=choice(WAREHOUSE_IDS),
        customer=choice(CUSTOMER_IDS),
        margin=choice(["25.00"] * 30 + ["0", "12.35", "50", "-999.99", "999.99"]),
        **{name: choice(DAYS) for name in ("planned", "actual")},
        **{name: choice(AMOUNTS) for name in ("value", "revenue", "cost", "profit")},
    )
    if row["delivery_date"] or random.random() < 0.1:
        row["delivery_date"] = choice(
            [None, *(shipment_date + timedelta(n) for n in (-1, 0, 1, 3, 3, 40))]
        )
    if random.random() < 0.1:
        row["on_time_flag"] = choice([None, True, False])
    return row


def _generate_customer(random: Random, customer_id: int) -> dict:
    segment = random.choice(["Retail"] * 4 + ["Wholesale", "Enterprise", "retail", ""])
    name = random.choice(NAMES) if random.random() < 0.5 else "Twin"
    return builders.customer(
        customer_id, name, segment, random.choice(["South"] * 5 + ["r" * 51])
    )


def _generate_booking(random: Random, shipment_id: int) -> dict:
    choices = {
        "shipment_date": [
            "2026-04-01",
            "2026-06-27",
            "2026-06-28",
            "2026-06-30",
            "2026-07-02",
        ],
        "planned_days": ["-2", "1.050", "2.250", "2.950", "3.000", "3.001", "99.999"],
        "status_roll": [
            "0",
            "0.0299",
            "0.03",
            "0.0499",
            "0.05",
            "0.1999",
            "0.2",
            "0.9999",
        ],
        "extra_days": [None, "0.700", "1.000", "-5.250"],
        "declared_value": [*AMOUNTS, "999999999.99"],
        "base_freight": AMOUNTS,
        "base_cost_ratio": ["0.5", "0.625", "0.9999"],
        "penalty_ratio": [None, "0.125", "0.9999"],
    }
    row = builders.make_booking(
        shipment_id, **{name: random.choice(v) for name, v in choices.items()}
    )
    return _inject_nulls(random, row) | {"shipment_id": shipment_id}


def _generate_feed(
    random: Random, versions: list[dict], days: list[date]
) -> list[dict]:
    messages = []
    for feed_id, row in enumerate(versions):
        day = random.choice([row.get("shipment_date", days[0]), random.choice(days)])
        minutes = random.choice(
            [0, 0, 30, 60, 90.000001, 150, 360, 1439.999, 15 * 1440]
        )
        event_time = datetime.fromordinal(day.toordinal()) + timedelta(minutes=minutes)
        received_time = event_time + timedelta(
            minutes=random.choice([-5, 0, 60, 61, 30000])
        )
        messages.append(
            builders.make_message(
                feed_id, event_time, _inject_nulls(random, row), received_time
            )
        )
    return _shuffle_with_duplicates(random, messages)


def _inject_nulls(random: Random, row: dict) -> dict:
    return {
        column: None if random.random() < 0.02 else value
        for column, value in row.items()
    }


def _shuffle_with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with random duplicates and one heavily duplicated row for skew."""
    rows_with_duplicates = [
        *rows,
        *random.choices(rows, k=len(rows) // 10),
        *[rows[1]] * (len(rows) // 2),
    ]
    random.shuffle(rows_with_duplicates)
    return rows_with_duplicates
