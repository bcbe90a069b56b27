"""Tests comparing data quality reports with hand-computed results. All rows, including corrupt ones, are synthetic."""

from datetime import date, datetime, timedelta

from tests.support import sale, values

NAN = float("nan")


def test_text_variants_are_mapped_to_standard_form(run):
    variants = ["PAY-later", "PAY-later", " gift   CARD ", "\tcash", "  ", None]
    sales = [sale(payment_method=text, sales_channel=None) for text in variants]
    report = run(
        "text_standardization", sales, raw_stores=[{"store_id": "S1", "state": " ny"}]
    )
    assert values(report) == [
        ("raw_stores", "state", " ny", "NY", 1),
        ("raw_transactions", "payment_method", "\tcash", " Cash", 1),
        ("raw_transactions", "payment_method", "  ", "", 1),
        ("raw_transactions", "payment_method", " gift   CARD ", "Gift Card", 1),
        ("raw_transactions", "payment_method", "PAY-later", "Pay-later", 2),
    ]


def test_utc_offset_shifts_transaction_month_but_not_signup_month(run):
    month_end_ts = "2024-01-31T23:30:00-02:00"
    sales = [
        sale(transaction_ts=text)
        for text in (month_end_ts, "2024-2-29", "2023-02-29", "31/01/2024", " ", None)
    ]
    report = run(
        "date_parse_audit",
        sales,
        raw_customers=[{"customer_id": "C1", "signup_date": month_end_ts}],
    )
    assert values(report) == [
        (
            "signup_date",
            "ok",
            "2024-01",
            1,
            datetime(2024, 1, 31),
            datetime(2024, 1, 31),
        ),
        ("transaction_ts", "missing", None, 1, None, None),
        (
            "transaction_ts",
            "ok",
            "2024-02",
            2,
            datetime(2024, 2, 1, 1, 30),
            datetime(2024, 2, 29),
        ),
        ("transaction_ts", "unreadable", None, 3, None, None),
    ]


def test_quarantine_reports_first_matching_rejection_reason(run):
    sales = [
        sale(None, store_id=None),
        sale("A", store_id=None, transaction_ts="never"),
        sale("B", transaction_ts="never", quantity=0),
        sale("C", quantity=0, unit_price=0.0),
        sale("C"),
        sale("D", unit_price=NAN),
        *[sale("E", quantity=None)] * 3,
    ]
    assert values(
        run("transaction_quarantine", sales), "transaction_id", "quantity", "reason"
    ) == [
        (None, 1, "missing_id"),
        ("A", 1, "missing_reference"),
        ("B", 0, "bad_timestamp"),
        ("C", 0, "bad_quantity"),
        ("C", 1, "duplicate"),
        ("D", 1, "bad_price"),
        *[("E", None, "duplicate")] * 2,
    ]


def test_product_is_fully_quarantined_when_deduplicated_row_has_invalid_price(run):
    products = [{"product_id": "P1", "unit_price": price} for price in (5.0, 0.0, 5.0)]
    other_dimensions = {
        "raw_customers": [(None, "Ann"), (None, "Bo"), ("C1",)],
        "raw_stores": [("S1",), ("S1",), ("s1",)],
    }
    assert values(
        run("dimension_quarantine", raw_products=products, **other_dimensions)
    ) == [
        ("raw_customers", None, "missing_id", 2),
        ("raw_products", "P1", "bad_price", 1),
        ("raw_products", "P1", "duplicate", 2),
        ("raw_stores", "S1", "duplicate", 1),
    ]


def test_trailing_comma_adds_field_but_quoted_comma_does_not(run):
    header = "product_id,product_name,category,subcategory,unit_cost,unit_price"
    lines = [
        header,
        'P1,"Tea, green",,,1,2',
        "",
        header,
        "P2;Tea;;;1;2",
        "P3,Tea,,,1,$2,",
        "P4,Tea,,,1,$2",
    ]
    rows = [
        {
            "file_name": "products.csv",
            "line_no": line_no,
            "source_name": "products",
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]
    assert values(
        run("csv_malformed_lines", raw_csv_lines=rows),
        "line_no",
        "field_count",
        "problem",
    ) == [
        (4, 6, "repeated_header"),
        (5, 1, "too_few_fields"),
        (6, 7, "too_many_fields"),
        (7, 6, "bad_number"),
    ]


def test_duplicates_conflict_only_on_columns_with_different_raw_values(run):
    sales = [
        *[sale("A", unit_price=NAN)] * 2,
        *[sale("B")] * 2,
        sale("B", store_id=None, payment_method="Cash"),
    ]
    assert values(
        run("duplicate_key_report", [*sales, sale("b"), sale(None), sale(None)])
    ) == [
        ("raw_transactions", "A", 2, 1, ""),
        ("raw_transactions", "B", 3, 2, "store_id,payment_method"),
    ]


def test_orphan_keys_are_classified_as_rejected_or_unknown(run):
    sales = [
        sale("A", total_amount=0.1),
        sale("B", total_amount=0.2, store_id="s1", transaction_ts="2024-03-01"),
        sale("C", quantity=0, customer_id="only in a voided sale"),
    ]
    dimensions = {
        "raw_products": [("P1",)],
        "raw_customers": [("C1",)],
        "raw_stores": [("S1",)],
    }
    assert values(run("orphan_key_report", sales, **dimensions)) == [
        ("product", "P1", "rejected", 2, 0.3, date(2024, 3, 1)),
        ("store", "s1", "unknown", 1, 0.2, date(2024, 3, 1)),
    ]


def test_profile_distinguishes_blanks_from_nulls_and_reports_finite_min_max(run):
    raw_values = [
        (" \t", NAN),
        ("", NAN),
        ("\xa0", float("inf")),
        ("🙂🙂🙂", -1.5),
        (None, 4.0),
        (None, None),
    ]
    profile = run(
        "raw_column_profile",
        [sale(payment_method=text, unit_price=price) for text, price in raw_values],
    )
    stats_by_column = {
        (table, column): stats for table, column, *stats in values(profile)
    }
    assert len(stats_by_column) == 32
    assert stats_by_column["raw_transactions", "payment_method"] == [
        6,
        2,
        4,
        2,
        3,
        None,
        None,
    ]
    assert stats_by_column["raw_transactions", "unit_price"] == [
        6,
        1,
        4,
        None,
        None,
        -1.5,
        4.0,
    ]
    assert stats_by_column["raw_stores", "city"] == [0, 0, 0, 0, None, None, None]


def test_delay_percentiles_are_not_interpolated(run):
    received_at = datetime(2025, 1, 2)
    timestamps = [
        *(
            str(received_at - timedelta(seconds=delay))
            for delay in [-5, *range(19), 86_401]
        ),
        "never",
    ]
    updates = [
        sale(transaction_ts=text, received_at=received_at) for text in timestamps
    ]
    report = run("late_arrival_report", transaction_updates=updates)
    assert values(report) == [(received_at.date(), 21, 19, 1, 9, 18, 86_401)]
