"""Streaming jobs. Each returns a configured writer; the caller sets a trigger and starts it.

`state` is a per-job folder on shared storage. Restarting a job with the same folder resumes from its checkpoint,
and results do not depend on arrival order, batching or restarts. Each micro-batch reads only the affected
partitions, so its cost does not grow with the amount of historical data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.analytics.stores import sliding_revenue, get_sliding_windows
from salesmart.functions.dates import utc_date
from salesmart.incremental.changes import newest_first
from salesmart.jobs.lake import by_day
from salesmart.operators.dedup import SortOrder
from salesmart.operators.joins import semi_join
from salesmart.plans import gold
from salesmart.plans.silver import conform_transactions
from salesmart.sources.files import Location
from salesmart.sources.runs import SortedRuns
from salesmart.sources.schemas import SALES, TRANSACTIONS, Source
from salesmart.sources.scratch import materialize, scratch_scope
from salesmart.sources.tables import PartitionedTable, Table
from salesmart.streaming.leaders import DedupChanges
from salesmart.streaming.profiles import AGGREGATE_KEYS, update_profiles

PublishCallback = Callable[[DedupChanges], object]


def land_bronze(records: DataFrame, table: Table, state: Location) -> DataStreamWriter:
    """Append each incoming record to a bronze table exactly once, with an ingestion timestamp."""
    # In a stream, current_timestamp() is the micro-batch timestamp, which the checkpoint preserves across retries.
    return _build_append_writer(
        records.withColumn("ingestion_timestamp", F.current_timestamp()), table, state
    )


def append_enriched_sales(
    updates: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    stores_df: DataFrame,
    table: Table,
    state: Location,
) -> DataStreamWriter:
    """Append valid rows, including corrections and duplicates, enriched with product, customer and store data."""
    enriched_df = gold.enrich_sales(
        conform_transactions(updates),
        products_df,
        customers_df,
        stores_df,
        keep=["received_at"],
    )
    return _build_append_writer(enriched_df, table, state)


def maintain_silver(
    raw: DataFrame, table: PartitionedTable, state: Location
) -> DataStreamWriter:
    """Maintain clean sales partitioned by day or month. A later version may replace a sale, or delete it if invalid."""
    return _build_dedup_writer(
        raw, TRANSACTIONS, state, lambda batch: batch.apply_to(table)
    )


def apply_updates(
    updates: DataFrame, table: PartitionedTable, state: Location
) -> DataStreamWriter:
    """Merge new, corrected and voided transactions into sales partitioned by day or month, by latest `received_at`.

    Voids are kept in the state as tombstones, so an out-of-order update cannot restore a deleted sale. The first batch
    indexes the partition of each existing sale so that later batches avoid a full table scan.
    """
    partition_index = SortedRuns(state / "origins", [TRANSACTIONS.key])

    def publish(batch: DedupChanges) -> None:
        changes, days_df = batch.changes(), batch.days
        if not partition_index.exists():
            initial_sales_df = (
                table.read() if table.exists() else changes.sales.limit(0)
            )
            partition_index.merge(
                initial_sales_df.select(TRANSACTIONS.key, *days_df.columns)
            )
        days_df = days_df.union(
            partition_index.find(changes.ids).select(*days_df.columns)
        )
        table.amend(changes.sales, changes.ids, table.partitions_of(days_df))

    return _build_foreach_batch_writer(
        updates, TRANSACTIONS, newest_first(TRANSACTIONS, "received_at"), state, publish
    )


def maintain_daily_summary(
    raw: DataFrame, table: PartitionedTable, state: Location
) -> DataStreamWriter:
    """Recompute the daily summary for the days each batch affects. Late rows update their transaction date."""
    sales_table = by_day(state / "sales")

    def publish(batch: DedupChanges) -> None:
        batch.apply_to(sales_table, "customer_id", "quantity", "total_amount")
        days_df = batch.days.select("transaction_date")
        table.merge(
            gold.summarize_days(sales_table.read(sales_table.partitions_of(days_df))),
            days_df,
            table.partitions_of(days_df),
        )

    return _build_dedup_writer(raw, SALES, state, publish)


def window_table(location: Location) -> PartitionedTable:
    """Return the target table for `maintain_sliding_revenue`, partitioned by window start date."""
    return by_day(location, utc_date("window_start"))


def maintain_sliding_revenue(
    raw: DataFrame, table: PartitionedTable, state: Location
) -> DataStreamWriter:
    """Maintain order counts and revenue per store over one-hour windows that slide every 15 minutes."""
    sales_table = by_day(state / "sales")

    def publish(batch: DedupChanges) -> None:
        batch.apply_to(sales_table, "store_id", "transaction_ts", "total_amount")
        affected_windows_df = materialize(get_sliding_windows(batch.moved()))
        # A window can span midnight, so read the partitions for both its start and its end.
        bounds_df = affected_windows_df.select(
            F.explode(F.array("window_start", "window_end")).alias("moment")
        )
        sales_df = sales_table.read(
            sales_table.partitions_of(
                bounds_df.select(utc_date("moment").alias("transaction_date"))
            )
        )
        window_starts_df = affected_windows_df.select("window_start")
        table.merge(
            semi_join(sliding_revenue(sales_df), window_starts_df),
            window_starts_df,
            table.partitions_of(affected_windows_df),
        )

    return _build_dedup_writer(raw, SALES, state, publish)


def profile_table(location: Location) -> SortedRuns:
    """Return the target table for `maintain_customer_profiles`. Each batch writes only the changed profiles."""
    return SortedRuns(location, ["customer_id"])


def maintain_customer_profiles(
    raw: DataFrame, customers_df: DataFrame, table: SortedRuns, state: Location
) -> DataStreamWriter:
    """Maintain the customer summary, recomputing only the customers affected by each batch."""
    sales_table = by_day(state / "sales")
    aggregates_table = SortedRuns(state / "tallies", AGGREGATE_KEYS)
    return _build_dedup_writer(
        raw,
        SALES,
        state,
        lambda batch: update_profiles(
            batch, sales_table, aggregates_table, table, customers_df
        ),
    )


def _build_append_writer(
    stream_df: DataFrame, table: Table, state: Location
) -> DataStreamWriter:
    writer = stream_df.writeStream.format(table.file_format)
    return writer.options(
        path=table.location.uri, checkpointLocation=(state / "checkpoint").uri
    )


def _build_dedup_writer(
    raw: DataFrame, source: Source, state: Location, publish: PublishCallback
) -> DataStreamWriter:
    return _build_foreach_batch_writer(
        raw.select(*source.columns), source, source.columns[1:], state, publish
    )


def _build_foreach_batch_writer(
    raw: DataFrame,
    source: Source,
    sort_order: SortOrder,
    state: Location,
    publish: PublishCallback,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(state.spark):
            publish(
                DedupChanges.elect(
                    batch_df, source, sort_order, state / "leaders", batch_id
                )
            )

    return raw.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", (state / "checkpoint").uri
    )
