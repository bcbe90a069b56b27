"""Lake storage layout: one table per `<root>/<layer>/<name>`."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_label
from salesmart.plans.dataset import Dataset
from salesmart.plans.gold import DAILY, ENRICHED, GOLD_TABLES, GoldTable
from salesmart.sources.files import Location
from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, Source
from salesmart.sources.scratch import create_work_folder
from salesmart.sources.tables import BucketedTable, PartitionedTable, Table

_STATUS_FILE = "_status.json"


class LakeError(Exception):
    """Raised when the lake is not in the state that a job requires."""


class IncompleteLakeError(LakeError):
    """Raised when the last run has not finished, so the lake's tables may come from different runs."""


def by_month(location: Location) -> PartitionedTable:
    """Return a sales table partitioned by `year_month`."""
    # Co-locate sales from the same hour, since adjacent rows compress well.
    return PartitionedTable(
        location,
        "year_month",
        sliced_by=F.expr("unix_seconds(transaction_ts) DIV 3600"),
    )


def month_partitioned_table(location: Location, day: Column | str) -> PartitionedTable:
    """Return a table partitioned by the month of a date column."""
    return PartitionedTable(location, "month", month_label(day))


def by_day(
    location: Location, day: Column | str = "transaction_date"
) -> PartitionedTable:
    """Return a table partitioned by a date column, suited to frequent intraday updates."""
    return PartitionedTable(location, "day", F.to_date(day))


@dataclass(frozen=True)
class Lake:
    """The location, file format and layout of a lake's tables.

    A `mergeable` lake stores the tables that receive updates as partitioned Parquet. This adds one shuffle per
    such table to a full refresh, but lets incremental updates rewrite only the affected partitions.
    """

    root: Location
    file_format: str = "parquet"
    mergeable: bool = False

    @classmethod
    def open(cls, root: Location, resuming: str | None = None) -> Lake:
        """Open an existing lake with its saved layout. Raise if any job other than `resuming` is unfinished."""
        if not (root / _STATUS_FILE).exists():
            raise FileNotFoundError(f"there is no lake at {root.uri}")
        status = json.loads((root / _STATUS_FILE).read_text())
        if (job := status.pop("unfinished")) not in (None, resuming):
            raise IncompleteLakeError(
                f"the last {job} of {root.uri} has not finished; run it again"
            )
        return cls(root, **status)

    @classmethod
    def temporary(cls, spark: SparkSession, mergeable: bool = False) -> Lake:
        """Create a lake in shared scratch space that lasts until the Python process exits."""
        return cls(create_work_folder(spark, "lake"), mergeable=mergeable)

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the lake."""
        return self.root.spark

    def record_status(self, unfinished: str | None) -> None:
        """Write the status file with the layout and the job, if any, that has only partially updated the tables."""
        status = {
            "file_format": self.file_format,
            "mergeable": self.mergeable,
            "unfinished": unfinished,
        }
        (self.root / _STATUS_FILE).write_text(json.dumps(status))

    def bronze(self, source: Source) -> Table:
        """Return the table of a source's raw rows and their load timestamps."""
        return Table(self.root / "bronze" / source.name, self.file_format)

    def silver(self, source: Source) -> Table | PartitionedTable:
        """Return the table of a source's clean rows."""
        location = self.root / "silver" / source.name
        if self.mergeable and source is TRANSACTIONS:
            return by_month(location)
        if self.mergeable and source is CUSTOMERS:
            return BucketedTable(location, [source.key])
        return Table(location, self.file_format)

    def gold(self, table: GoldTable) -> Table | PartitionedTable:
        """Return the reporting table for a gold table definition."""
        location = self.root / "gold" / table.name
        if self.mergeable and table is ENRICHED:
            return by_month(location)
        if self.mergeable and table is DAILY:
            return month_partitioned_table(location, DAILY.key)
        if self.mergeable and not table.by_period:
            return BucketedTable(location, [table.key])
        return Table(location, self.file_format)

    def latest_updates(self, source: Source) -> BucketedTable:
        """Return the table of a source's latest raw update per updated key, including voided transactions."""
        return BucketedTable(self.root / "updates" / source.name, [source.key])

    def quarantine(self, name: str) -> Table:
        """Return a table of rejected rows or lines, retained for upstream producers to fix."""
        return Table(self.root / "quarantine" / name, self.file_format)

    def gold_by_name(self) -> dict[str, DataFrame]:
        """Read all gold tables, keyed by the names that SQL reports use."""
        return {table.name: self.gold(table).read() for table in GOLD_TABLES}


@dataclass(frozen=True)
class SilverTables:
    """Adapter that exposes a lake's silver tables through the same accessors as `Dataset`."""

    lake: Lake

    def transactions(self) -> DataFrame:
        """Read clean sales with all their columns."""
        return self.lake.silver(TRANSACTIONS).read()

    def sales(self) -> DataFrame:
        """Read clean sales. Column pruning skips any unused columns."""
        return self.transactions()

    def products(self) -> DataFrame:
        """Read clean products."""
        return self.lake.silver(PRODUCTS).read()

    def customers(self) -> DataFrame:
        """Read clean customers."""
        return self.lake.silver(CUSTOMERS).read()

    def stores(self) -> DataFrame:
        """Read clean stores."""
        return self.lake.silver(STORES).read()


def load_clean_tables(spark: SparkSession, data_dir: str) -> SilverTables | Dataset:
    """Return the silver tables if `data_dir` is a lake, otherwise a `Dataset` that cleans its raw tables."""
    root = Location(spark, data_dir)
    return (
        SilverTables(Lake.open(root))
        if (root / _STATUS_FILE).exists()
        else Dataset(spark, data_dir)
    )
