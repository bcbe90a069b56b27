"""Entry points that run the streaming jobs on a folder of raw tables.

Each replays its input in several batches, restarting the job between them, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.lake import Lake, by_day, month_partitioned_table
from salesmart.plans.dataset import Dataset
from salesmart.sources.files import Location
from salesmart.sources.schemas import DIMENSIONS, SALES, TRANSACTIONS
from salesmart.sources.scratch import materialized, create_work_folder
from salesmart.sources.tables import Table
from salesmart.streaming import jobs
from salesmart.streaming.replay import replay_archive, replay_table


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transaction CSV files into bronze and return ingestion statistics per file."""
    lines_df = Dataset(spark, data_dir).table("raw_csv_lines")
    table = Table(_create_output_folder(spark))
    with create_work_folder(spark, "state") as state:
        replay_archive(
            lines_df,
            TRANSACTIONS,
            lambda stream_df: jobs.land_bronze(stream_df, table, state),
        )
    # Use an explicit schema because there are no files to infer it from until the first one arrives.
    bronze_df = spark.read.schema(f"{TRANSACTIONS.schema}, file_name string").parquet(
        table.location.uri
    )
    return bronze_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(TRANSACTIONS.key)).alias("missing_ids"),
        F.zeroifnull(F.sum("quantity")).alias("quantity_sum"),
    )


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate the transaction stream and return the clean sales."""
    raw_df = Dataset(spark, data_dir).raw(TRANSACTIONS)
    table = by_day(_create_output_folder(spark))
    with create_work_folder(spark, "state") as state:
        replay_table(
            raw_df, lambda stream_df: jobs.maintain_silver(stream_df, table, state)
        )
    return table.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary incrementally from the transaction stream."""
    raw_df = Dataset(spark, data_dir).raw(SALES)
    table = month_partitioned_table(_create_output_folder(spark), "transaction_date")
    with create_work_folder(spark, "state") as state:
        replay_table(
            raw_df,
            lambda stream_df: jobs.maintain_daily_summary(stream_df, table, state),
        )
    return table.read()


def stream_store_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and revenue per store over one-hour windows that slide every 15 minutes."""
    raw_df = Dataset(spark, data_dir).raw(SALES)
    table = jobs.window_table(_create_output_folder(spark))
    with create_work_folder(spark, "state") as state:
        replay_table(
            raw_df,
            lambda stream_df: jobs.maintain_sliding_revenue(stream_df, table, state),
        )
    return table.read()


def stream_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer purchase profiles incrementally from the transaction stream."""
    dataset = Dataset(spark, data_dir)
    table = jobs.profile_table(_create_output_folder(spark))
    with create_work_folder(spark, "state") as state, materialized(
        dataset.customers()
    ) as customers_df:
        replay_table(
            dataset.raw(SALES),
            lambda stream_df: jobs.maintain_customer_profiles(
                stream_df, customers_df, table, state
            ),
        )
    return table.read()


def stream_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of new, corrected and voided transactions into the clean sales table and return the result."""
    dataset = Dataset(spark, data_dir)
    table = by_day(_create_output_folder(spark))
    table.write(
        dataset.transactions().withColumn("received_at", F.lit(None).cast("timestamp"))
    )
    with create_work_folder(spark, "state") as state:
        replay_table(
            dataset.table("transaction_updates"),
            lambda stream_df: jobs.apply_updates(stream_df, table, state),
        )
    return table.read()


def _create_output_folder(spark: SparkSession) -> Location:
    return create_work_folder(spark, "stream-table")
