"""Tests for streaming jobs with late duplicates, out-of-order arrivals and batch failures."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesmart.jobs.lake import by_day, by_month, month_partitioned_table
from salesmart.plans.dataset import TABLE_SCHEMAS
from salesmart.plans.silver import clean_customers
from salesmart.sources.files import Location
from salesmart.streaming import jobs
from salesmart.streaming.leaders import DedupChanges
from tests.support import (
    create_arrow_table,
    create_clean_transactions,
    create_df,
    measure_row_counts,
    sale,
    stop,
    values,
)


@pytest.fixture
def deliver(spark):
    """Return a helper that writes any given rows to the input directory and runs a job on all available data."""

    def run_job(job, table, *rows, schema_name="raw_transactions"):
        input_path = f"{table.location.uri}-inbox"
        state = Location(spark, f"{table.location.uri}-state")
        if rows:
            pq.write_to_dataset(create_arrow_table(schema_name, rows), input_path)
        stream_df = spark.readStream.schema(TABLE_SCHEMAS[schema_name]).parquet(
            input_path
        )
        job(stream_df, table, state).trigger(
            availableNow=True
        ).start().awaitTermination()

    return run_job


def maintain_profiles(raw, table, state):
    customers = clean_customers(create_df(state.spark, "raw_customers", []))
    return jobs.maintain_customer_profiles(raw, customers, table, state)


@pytest.mark.parametrize("layout", [by_day, by_month])
def test_late_duplicate_moves_or_deletes_existing_sale(deliver, folder, layout):
    table = layout(folder / "table")
    deliver(
        jobs.maintain_silver,
        table,
        sale("moved"),
        sale("removed"),
        sale("kept", transaction_ts="2024-05-01"),
    )
    late_duplicates = (
        sale("moved", transaction_ts="2024-01-01"),
        sale("removed", quantity=0),
        sale("kept", transaction_ts="2025"),
    )
    deliver(jobs.maintain_silver, table, *late_duplicates)
    assert values(table.read(), "transaction_id", "year_month") == [
        ("kept", "2024-05"),
        ("moved", "2024-01"),
    ]


def test_failed_batch_is_applied_exactly_once_after_restart(
    deliver, folder, monkeypatch
):
    table = month_partitioned_table(folder / "table", "transaction_date")
    deliver(jobs.maintain_daily_summary, table, sale("A", quantity=2), sale("B"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "merge", stop)
        deliver(
            jobs.maintain_daily_summary, table, sale("A"), sale("C", customer_id="C2")
        )
    deliver(jobs.maintain_daily_summary, table)
    assert values(table.read()) == [(date(2024, 3, 5), 3, 2, 3, 30.0, 10.0)]


def test_sliding_windows_span_month_boundary(deliver, folder):
    table = jobs.window_table(folder / "table")
    deliver(
        jobs.maintain_sliding_revenue,
        table,
        sale("A", transaction_ts="2024-04-01 00:10:00"),
    )
    deliver(
        jobs.maintain_sliding_revenue,
        table,
        sale("B", transaction_ts="2024-03-31 23:45:00"),
    )
    windows = [
        (f"{start:%d %H:%M}", orders)
        for start, orders in values(table.read(), "window_start", "orders_count")
    ]
    assert windows == [
        ("31 23:00", 1),
        ("31 23:15", 2),
        ("31 23:30", 2),
        ("31 23:45", 2),
        ("01 00:00", 1),
    ]


def test_customer_profile_is_deleted_when_only_sale_is_reassigned(deliver, folder):
    table = jobs.profile_table(folder / "table")
    deliver(maintain_profiles, table, sale("A", customer_id="C2"), sale("B"))
    deliver(maintain_profiles, table, sale("A", customer_id="C1"))
    assert values(table.read(), "customer_id", "orders_count") == [("C1", 2)]


def test_replayed_batch_does_not_double_count(deliver, folder, monkeypatch):
    table = jobs.profile_table(folder / "table")
    deliver(
        maintain_profiles,
        table,
        sale("A", product_id="P2", transaction_ts="2024-06-01"),
        sale("B"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DedupChanges, "apply_to", stop)
        deliver(
            maintain_profiles,
            table,
            sale("A"),
            sale("C", product_id="P3"),
            sale("D", product_id="P4", quantity=2),
        )
    deliver(maintain_profiles, table)
    assert values(table.read().drop("customer_name", "gender", "age")) == [
        ("C1", 4, 50.0, 12.5, date(2024, 3, 5), 3)
    ]


@pytest.mark.parametrize(
    "job, layout",
    [
        (jobs.maintain_silver, by_day),
        (jobs.maintain_sliding_revenue, jobs.window_table),
        (maintain_profiles, jobs.profile_table),
    ],
    ids=["sales", "windows", "profiles"],
)
def test_batch_io_is_roughly_constant_as_history_grows_tenfold(
    spark, deliver, folder, job, layout
):
    def make_sales(ids):
        timestamps = (
            f"{date(2024, 3, 31) - timedelta(max(n, 0) // 10_000)} 10:00" for n in ids
        )
        return [
            sale(f"T{n}", customer_id=f"C{abs(n) // 2}", transaction_ts=ts)
            for n, ts in zip(ids, timestamps)
        ]

    def measure_batch_io(history_size):
        table = layout(folder / f"after-{history_size}")
        deliver(job, table, *make_sales(range(history_size)))
        return measure_row_counts(
            spark, lambda: deliver(job, table, *make_sales(range(-100, 0)))
        )

    short_history_io = measure_batch_io(20_000)
    long_history_io = measure_batch_io(200_000)
    assert (
        0 < long_history_io.read < 1.5 * short_history_io.read
        and 0 < long_history_io.written < 1.5 * short_history_io.written
    )


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "out of order"])
def test_latest_update_wins_regardless_of_batch_order(deliver, folder, direction):
    earlier, later = ({"received_at": datetime(2025, 1, day)} for day in (1, 2))
    batches = [
        [sale("voided", **earlier), sale("corrected", **earlier)],
        [sale("voided", quantity=0, **later), sale("corrected", quantity=7, **later)],
    ]
    table = by_month(folder / "table")
    for rows in batches[::direction]:
        deliver(jobs.apply_updates, table, *rows, schema_name="transaction_updates")
    assert values(table.read(), "transaction_id", "quantity") == [("corrected", 7)]


def test_large_stream_profiles_do_not_use_executor_state_store(
    deliver, folder, as_if_large
):
    table = jobs.profile_table(folder / "table")
    deliver(
        maintain_profiles,
        table,
        *[sale(f"T{n}", customer_id="C2", product_id=f"P{n}") for n in range(400)],
    )
    deliver(
        maintain_profiles,
        table,
        *[sale(f"T{n}", product_id=f"P{n % 7}") for n in range(100, 600)] * 2,
    )
    profiles = values(
        table.read(), "customer_id", "orders_count", "unique_products_purchased"
    )
    assert profiles == [("C1", 500, 7), ("C2", 100, 100)]
    checkpoint = Path(f"{table.location.uri}-state", "checkpoint")
    assert (checkpoint / "commits").exists() and not (checkpoint / "state").exists()


def list_data_files(table):
    return set(Path(table.location.uri).rglob("*.parquet"))


def test_discarded_duplicates_do_not_rewrite_daily_summary(deliver, folder):
    table = month_partitioned_table(folder / "table", "transaction_date")
    deliver(jobs.maintain_daily_summary, table, sale("A"), sale("B"))
    files_before = list_data_files(table)
    deliver(
        jobs.maintain_daily_summary, table, sale("A"), sale("B", quantity=2), sale(None)
    )
    assert list_data_files(table) == files_before
    assert values(table.read()) == [(date(2024, 3, 5), 2, 1, 2, 20.0, 10.0)]


def test_only_partitions_with_removed_sales_are_rewritten(deliver, folder, as_if_large):
    table = by_day(folder / "table")
    deliver(
        jobs.maintain_silver,
        table,
        sale("kept"),
        sale("moved", transaction_ts="2024-04-01"),
    )
    files_before = list_data_files(table)
    deliver(jobs.maintain_silver, table, sale("new"), sale("moved"))
    assert [path.parent.name for path in files_before - list_data_files(table)] == [
        "day=2024-04-01"
    ]
    assert values(table.read(["2024-03-05"]), "transaction_id") == [
        "kept",
        "moved",
        "new",
    ]
    assert table.read().count() == 3


def test_updates_rewrite_only_partitions_with_replaced_sales(
    spark, deliver, folder, as_if_large
):
    table = by_day(folder / "table")
    update_metadata = {"received_at": datetime(2025, 1, 1)}
    table.write(
        create_clean_transactions(
            spark, [sale("kept"), sale("voided", transaction_ts="2024-04-01")]
        )
    )
    files_before = list_data_files(table)
    late_sales = [sale(f"T{n}", **update_metadata) for n in range(300)]
    deliver(
        jobs.apply_updates,
        table,
        sale("voided", quantity=0, **update_metadata),
        *late_sales,
        schema_name="transaction_updates",
    )
    assert [path.parent.name for path in files_before - list_data_files(table)] == [
        "day=2024-04-01"
    ]
    assert values(table.read().groupBy("transaction_date").count()) == [
        (date(2024, 3, 5), 301)
    ]
