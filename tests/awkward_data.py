"""A small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicate keys and conflicting records are common. The corrupted text
and CSV lines are deliberate. Customer, store, product and transaction ids are each skewed towards one hot key.
"""

from datetime import datetime, timedelta
from math import inf, nan
from random import Random

from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS

TEXTS = [
    "tea",
    " TEA ",
    "green  tea",
    "\tgreen tea",
    "o'neil-SMITH",
    "ÉCLAIR au lait",
    "чай",
    "",
    "  ",
    None,
]
DATES = [
    "2020-01-02",
    " 2020-1-2 ",
    "2020-01-02T23:00:00-05:00",
    "2021-07",
    "2019",
    "2021-02-30",
    "n/a",
    "",
    None,
]
AMOUNTS = [
    2.5,
    2.5,
    10.0,
    10.0,
    10.0,
    9.0,
    2.675,
    1.005,
    19.999,
    0.004,
    0.0,
    -3.0,
    nan,
    inf,
    None,
]
DAYS = [
    "2022-09-15",
    "2023-01-01",
    "2023-01-31",
    "2023-02-28",
    "2023-12-31",
    "2024-01-15",
    "2024-02-29",
]
SECONDS = [0, 0, 120, 241, 1800, 3601, 43_200, 84_600, 86_399]
TIME_LAYOUTS = [
    *["%F %T"] * 14,
    "%FT%TZ",
    "%FT%T+05:30",
    " %F %T ",
    "%F %T.5",
    "%F %H:%M",
    "%F",
    "%d/%m/%Y",
]


def generate_edge_case_tables(seed=7):
    """Return generated rows for every raw table, keyed by table name."""
    rng = Random(seed)

    def make_key(prefix, count):
        return rng.choice(
            [f"{prefix}0"] * 6
            + [f"{prefix}{rng.randrange(count)}"] * 13
            + [make_malformed_key(prefix)]
        )

    def make_malformed_key(prefix):
        return rng.choice(
            [None, None, "", f" {prefix}1", f"{prefix.lower()}1", f"{prefix}é"]
        )

    def make_transaction():
        day = datetime.fromisoformat(rng.choice(DAYS)) + timedelta(
            days=rng.choice([0, 0, 0, 1, 9])
        )
        timestamp = day + timedelta(seconds=rng.choice(SECONDS))
        raw_timestamp = rng.choice(
            [timestamp.strftime(rng.choice(TIME_LAYOUTS))] * 30
            + [None, "10:00:00", "202401"]
        )
        foreign_keys = make_key("C", 30), make_key("S", 5), make_key("P", 14)
        measures = (
            rng.choice([1] * 12 + [2, 2, 3, 400, None, 0, -1]),
            rng.choice([10.0] * 20 + AMOUNTS),
            rng.choice([0.0] * 8 + [0.1, 0.125, 0.005, 1.0, 1.5, -0.1, nan, None]),
            rng.choice([None] * 15 + AMOUNTS),
        )
        return (
            make_key("T", 2500),
            raw_timestamp,
            *foreign_keys,
            *measures,
            rng.choice(TEXTS),
            rng.choice(TEXTS),
        )

    def make_product():
        return (
            make_key("P", 16),
            *rng.choices(TEXTS, k=3),
            rng.choice(AMOUNTS),
            rng.choice(AMOUNTS),
        )

    def make_customer():
        first_name, last_name, gender, city = rng.choices(TEXTS[:3] + TEXTS[-3:], k=4)
        age = rng.choice([30, 30, 41, -1, 999, None])
        return (
            make_key("C", 60),
            first_name,
            last_name,
            gender,
            age,
            city,
            rng.choice([" ab ", "", None]),
            rng.choice(DATES),
        )

    def make_store():
        return make_key("S", 5), *rng.choices(TEXTS, k=5), rng.choice(DATES)

    def generate_rows(make_row, count):
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 10)
        rng.shuffle(rows)
        return rows

    def make_timestamp():
        return datetime.fromisoformat(rng.choice(DAYS[1:5])) + timedelta(
            seconds=rng.choice([0, 0.25])
        )

    row_factories = {
        TRANSACTIONS: make_transaction,
        PRODUCTS: make_product,
        CUSTOMERS: make_customer,
        STORES: make_store,
    }
    return {
        "raw_transactions": generate_rows(make_transaction, 2500),
        "raw_products": generate_rows(make_product, 30),
        "raw_customers": generate_rows(make_customer, 150),
        "raw_stores": generate_rows(make_store, 8),
        "transaction_updates": generate_rows(
            lambda: (
                *make_transaction(),
                rng.choice(["SPRING", None]),
                make_timestamp(),
            ),
            400,
        ),
        "product_updates": generate_rows(
            lambda: (
                *rng.choice([make_product(), ("P1", *"aaa", 1.0, 2.0)]),
                make_timestamp(),
            ),
            90,
        ),
        "customer_updates": generate_rows(
            lambda: (*make_customer(), make_timestamp()), 40
        ),
        "raw_csv_lines": [
            (file_name, line_number, source.name, line)
            for source, make_row in row_factories.items()
            for file_name in (f"{source.name}.csv", f"{source.name} 100%=late.csv")
            for line_number, line in enumerate(
                _generate_csv_file(source, generate_rows(make_row, 120), rng), start=1
            )
        ],
    }


def _generate_csv_file(source, rows, rng):
    header = ",".join(source.columns)
    yield header
    for row in rows:
        fields = [
            (
                ""
                if value is None or value == inf
                else "NaN" if value != value else str(value)
            )
            for value in row
        ]
        corrupt_index = rng.randrange(4 * len(fields))
        if corrupt_index < len(fields):
            fields[corrupt_index] = rng.choice(
                [
                    f'"{fields[corrupt_index]}"',
                    "2.0",
                    "$4.50",
                    '"4,50"',
                    r'"12\" x, y"',
                    '""',
                ]
            )
        line = ",".join(fields)
        yield rng.choice(
            [line] * 20
            + ["", " \t", header, f"{line},", f"#{line}", fields[0], "a;b;c", ",,"]
        )
