"""Queries that run the layer jobs on a folder of raw tables. Each writes to scratch space and reports its output."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.concurrency import run_concurrently
from salesmart.jobs.lake import Lake
from salesmart.operators.joins import union_all
from salesmart.plans.dataset import Dataset
from salesmart.plans.gold import ENRICHED, SUMMARIES
from salesmart.sources.csv_files import read_delivery, unpack_archive
from salesmart.sources.files import Location
from salesmart.sources.schemas import SOURCES, TRANSACTIONS, Source
from salesmart.sources.scratch import create_work_folder
from salesmart.sources.tables import SAVE_MODES, Table, TableExistsError

log = logging.getLogger(__name__)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction CSV files with the fixed schema, keeping malformed records."""
    return read_delivery(
        extract_csv_delivery(Dataset(spark, data_dir), [TRANSACTIONS]), TRANSACTIONS
    )


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw transactions to a table and read them back."""
    table = Table(create_work_folder(spark, "stored") / TRANSACTIONS.name)
    table.write(Dataset(spark, data_dir).raw(TRANSACTIONS))
    return table.read()


def overwritten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a raw transactions table's rows and schema with a batch that has extra columns, and read it back."""
    dataset = Dataset(spark, data_dir)
    table = Table(create_work_folder(spark, "overwritten") / TRANSACTIONS.name)
    table.write(dataset.raw(TRANSACTIONS))
    table.write(dataset.table("transaction_updates"))
    return table.read()


def table_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a second batch to an existing table in each save mode, and summarize the resulting tables."""
    dataset = Dataset(spark, data_dir)
    folder = create_work_folder(spark, "save-modes")
    initial_df = dataset.raw(TRANSACTIONS)
    updates_df = dataset.table("transaction_updates")

    def evaluate_save_mode(mode: str) -> DataFrame:
        table = Table(folder / mode)
        write_rejected = False
        table.write(initial_df, mode)
        try:
            table.write(
                (
                    updates_df
                    if mode == "overwrite"
                    else updates_df.select(*initial_df.columns)
                ),
                mode,
            )
        except TableExistsError:
            write_rejected = True
        stored_df = table.read()
        return stored_df.agg(
            F.lit(mode).alias("save_mode"),
            F.lit(write_rejected).alias("refused"),
            F.count("*").alias("row_count"),
            F.lit(len(stored_df.columns)).alias("column_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity_sum"),
        )

    return union_all(run_concurrently(spark, evaluate_save_mode, SAVE_MODES))


def table_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with new columns to the stored transactions, and read all rows with the merged schema."""
    dataset = Dataset(spark, data_dir)
    table = Table(create_work_folder(spark, "widened") / TRANSACTIONS.name)
    table.write(dataset.raw(TRANSACTIONS))
    table.write(dataset.table("transaction_updates"), "append")
    return table.read()


def extract_csv_delivery(
    data: Dataset, sources: Sequence[Source] = SOURCES
) -> Location:
    """Extract the dataset's archived CSV files to a scratch folder, with one subfolder per source."""
    lines_df = data.table("raw_csv_lines")
    folder = create_work_folder(data.spark, "delivery")
    run_concurrently(
        data.spark,
        lambda source: unpack_archive(lines_df, source, folder / source.name),
        sources,
    )
    return folder
