"""Data quality reports computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.concurrency import run_concurrently
from salesmart.jobs.lake import Lake
from salesmart.operators.joins import union_all
from salesmart.plans.dataset import Dataset
from salesmart.quality import audits, profiles
from salesmart.quality.csv_lines import find_malformed_lines
from salesmart.quality.quarantine import count_rejections, quarantine
from salesmart.sources.schemas import (
    DIMENSIONS,
    SOURCES,
    TRANSACTIONS,
    ColumnKind,
    Source,
)


def text_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw text value in the four sources with its standardized form and frequency."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        profiles.profile_spellings(dataset.raw(source), source) for source in SOURCES
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parsed, missing and unparseable values of each raw date or timestamp column."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        profiles.profile_date_parsing(dataset.raw(source), source, column)
        for source in SOURCES
        for column in source.columns_of(ColumnKind.DATE, ColumnKind.TIMESTAMP)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and min/max for each column of the four sources."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        profiles.profile_columns(dataset.raw(source), source) for source in SOURCES
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys, distinguishing harmless duplicates from conflicting records."""
    dataset = Dataset(spark, data_dir)
    dfs = run_concurrently(
        spark,
        lambda source: profiles.profile_duplicate_keys(dataset.raw(source), source),
        SOURCES,
    )
    return union_all(dfs)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction arrival delays, which determine how far back reports must be restated."""
    return profiles.profile_arrival_delays(
        Dataset(spark, data_dir).table("transaction_updates")
    )


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected transactions and their rejection reasons to a quarantine table and return its rows."""
    table = Lake.temporary(spark).quarantine(TRANSACTIONS.name)
    return quarantine(Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS, table)


def dimension_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected product, customer and store rows, and count them by key and reason."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.temporary(spark)

    def quarantine_and_count(source: Source) -> DataFrame:
        return count_rejections(
            quarantine(dataset.raw(source), source, lake.quarantine(source.name)),
            source,
        )

    return union_all(run_concurrently(spark, quarantine_and_count, DIMENSIONS))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed CSV lines that ingestion pads, truncates or sets to null."""
    table = Lake.temporary(spark).quarantine("csv_lines")
    table.write(find_malformed_lines(Dataset(spark, data_dir).table("raw_csv_lines")))
    return table.read()


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product, customer and store IDs referenced by sales but missing from the cleaned dimensions."""
    dataset = Dataset(spark, data_dir)
    return audits.find_orphan_keys(dataset.sales(), dataset.raw_sources(DIMENSIONS))


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales whose trusted total is inconsistent with their quantity, price and discount."""
    return audits.find_inconsistent_totals(Dataset(spark, data_dir).sales())


def double_charge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that were probably charged twice under different transaction IDs."""
    return audits.find_double_charges(Dataset(spark, data_dir).sales())


def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a store reported no sales despite a high expected volume."""
    return audits.find_feed_gaps(Dataset(spark, data_dir).sales())
