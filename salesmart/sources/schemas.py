"""Schemas of the four input sources. A column's kind determines both its raw type and how it is cleaned."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto


class ColumnKind(Enum):
    """The logical type of a source column."""

    ID = auto()
    TEXT = auto()
    CODE = auto()
    DATE = auto()
    TIMESTAMP = auto()
    INTEGER = auto()
    NUMBER = auto()

    @property
    def raw_type(self) -> str:
        """The Spark type at ingestion. Dates remain strings until cleaning, so invalid values can be inspected."""
        return {ColumnKind.INTEGER: "int", ColumnKind.NUMBER: "double"}.get(
            self, "string"
        )


@dataclass(frozen=True, eq=False)
class Source:
    """The fixed schema of an input source. Its first column is the business key."""

    name: str
    fields: Mapping[str, ColumnKind]

    @property
    def columns(self) -> list[str]:
        """Column names in file order."""
        return list(self.fields)

    @property
    def key(self) -> str:
        """Name of the business key."""
        return self.columns[0]

    @property
    def schema(self) -> str:
        """The raw schema as DDL."""
        return ", ".join(
            f"{column} {kind.raw_type}" for column, kind in self.fields.items()
        )

    @property
    def raw_table(self) -> str:
        """Name of the table that holds the raw rows."""
        return f"raw_{self.name}"

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        """Return the names of the columns of the given kinds, in file order."""
        return [column for column, kind in self.fields.items() if kind in kinds]


PRODUCTS = Source(
    "products",
    {
        "product_id": ColumnKind.ID,
        "product_name": ColumnKind.TEXT,
        "category": ColumnKind.TEXT,
        "subcategory": ColumnKind.TEXT,
        "unit_cost": ColumnKind.NUMBER,
        "unit_price": ColumnKind.NUMBER,
    },
)

CUSTOMERS = Source(
    "customers",
    {
        "customer_id": ColumnKind.ID,
        "first_name": ColumnKind.TEXT,
        "last_name": ColumnKind.TEXT,
        "gender": ColumnKind.TEXT,
        "age": ColumnKind.INTEGER,
        "city": ColumnKind.TEXT,
        "state": ColumnKind.CODE,
        "signup_date": ColumnKind.DATE,
    },
)

STORES = Source(
    "stores",
    {
        "store_id": ColumnKind.ID,
        "store_name": ColumnKind.TEXT,
        "store_type": ColumnKind.TEXT,
        "city": ColumnKind.TEXT,
        "state": ColumnKind.CODE,
        "region": ColumnKind.TEXT,
        "open_date": ColumnKind.DATE,
    },
)

TRANSACTIONS = Source(
    "transactions",
    {
        "transaction_id": ColumnKind.ID,
        "transaction_ts": ColumnKind.TIMESTAMP,
        "customer_id": ColumnKind.ID,
        "store_id": ColumnKind.ID,
        "product_id": ColumnKind.ID,
        "quantity": ColumnKind.INTEGER,
        "unit_price": ColumnKind.NUMBER,
        "discount_pct": ColumnKind.NUMBER,
        "total_amount": ColumnKind.NUMBER,
        "payment_method": ColumnKind.TEXT,
        "sales_channel": ColumnKind.TEXT,
    },
)

SOURCES = (TRANSACTIONS, PRODUCTS, CUSTOMERS, STORES)
DIMENSIONS = (PRODUCTS, CUSTOMERS, STORES)

# Transactions without the two trailing text columns, which few metrics need and are the most expensive to clean.
SALES = Source(
    "transactions",
    {
        column: kind
        for column, kind in TRANSACTIONS.fields.items()
        if kind is not ColumnKind.TEXT
    },
)
