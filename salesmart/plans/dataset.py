"""Access to a folder of raw Parquet tables, the input to the built-in queries."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import silver
from salesmart.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    SOURCES,
    STORES,
    TRANSACTIONS,
    Source,
)

# Explicit schemas avoid a schema inference job on every read.
TABLE_SCHEMAS = {
    **{source.raw_table: source.schema for source in SOURCES},
    "raw_csv_lines": "file_name string, line_no bigint, source_name string, line_text string",
    "transaction_updates": f"{TRANSACTIONS.schema}, promo_code string, received_at timestamp",
    "product_updates": f"{PRODUCTS.schema}, changed_at timestamp",
    "customer_updates": f"{CUSTOMERS.schema}, changed_at timestamp",
}


@dataclass(frozen=True)
class Dataset:
    """Raw and cleaned views of the tables in `TABLE_SCHEMAS`, stored at `<folder>/<name>.parquet`.

    Every method is lazy, except that cleaning a large table eagerly scans it for duplicate keys.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw(self, source: Source) -> DataFrame:
        """Return the raw rows of one source."""
        return self.table(source.raw_table).select(*source.columns)

    def raw_sources(
        self, sources: Iterable[Source] = SOURCES
    ) -> dict[Source, DataFrame]:
        """Return a mapping from each source to its raw rows."""
        return {source: self.raw(source) for source in sources}

    def transactions(self) -> DataFrame:
        """Return cleaned sales transactions with all columns."""
        return silver.clean_transactions(self.raw(TRANSACTIONS))

    def sales(self) -> DataFrame:
        """Return cleaned sales without payment method and channel. Cheaper than `transactions`."""
        return silver.clean_sales(self.raw(TRANSACTIONS))

    def products(self) -> DataFrame:
        """Return cleaned products."""
        return silver.clean_products(self.raw(PRODUCTS))

    def customers(self) -> DataFrame:
        """Return cleaned customers."""
        return silver.clean_customers(self.raw(CUSTOMERS))

    def stores(self) -> DataFrame:
        """Return cleaned stores."""
        return silver.clean_stores(self.raw(STORES))
