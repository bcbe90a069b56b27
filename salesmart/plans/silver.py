"""Silver layer: one valid, standardized row per business key.

Every source goes through the same steps: deduplicate by key using the raw values, standardize each column
according to its kind, fill nulls with defaults, and drop invalid rows. Deduplication runs before validation,
so an invalid duplicate can be selected over a valid one. Extra columns pass through.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_label, parse_date, parse_timestamp, utc_date
from salesmart.functions.money import finite, net_amount, round_money
from salesmart.functions.reuse import built_once
from salesmart.functions.text import title_case, upper_case
from salesmart.operators.cleaning import impute_mean, is_positive
from salesmart.operators.dedup import deduplicate_stored
from salesmart.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STORES,
    TRANSACTIONS,
    ColumnKind,
    Source,
)

# Default values for nulls, by source and column. Blank strings are not treated as null and get no default.
DEFAULTS = {
    "products": {
        "category": "Unknown",
        "subcategory": "Unknown",
        "unit_cost": 0.0,
        "unit_price": 0.0,
    },
    "customers": {"gender": "Unknown", "city": "Unknown", "state": "NA"},
    "stores": {"region": "Unknown"},
    "transactions": {"quantity": 1, "unit_price": 0.0, "discount_pct": 0.0},
}
# Used to impute missing customer ages when no usable mean is available.
FALLBACK_AGE = 35

STANDARDIZERS = {
    ColumnKind.TEXT: title_case,
    ColumnKind.CODE: upper_case,
    ColumnKind.DATE: parse_date,
    ColumnKind.TIMESTAMP: parse_timestamp,
    ColumnKind.NUMBER: finite,
}


@built_once
def standard_value(source: Source, column: str) -> Column:
    """Return an expression that standardizes a raw column and fills nulls with its default, if any."""
    kind = source.fields[column]
    defaults = DEFAULTS[source.name]
    value = (
        STANDARDIZERS[kind](F.col(column)) if kind in STANDARDIZERS else F.col(column)
    )
    return F.coalesce(value, F.lit(defaults[column])) if column in defaults else value


def standardize_columns(raw: DataFrame, source: Source) -> DataFrame:
    """Standardize every column of a source without filtering rows."""
    return raw.withColumns(
        {column: standard_value(source, column) for column in source.columns}
    )


def deduplicate_raw(raw: DataFrame, source: Source) -> DataFrame:
    """Keep the raw row that sorts first for each non-null key, so input order and repeated rows have no effect."""
    return deduplicate_stored(raw, [source.key], source.columns[1:])


def get_rejection_rules(source: Source) -> dict[str, Column]:
    """Map rejection reasons for deduplicated rows to predicates on the raw columns, in order of precedence."""
    if source.name == PRODUCTS.name:
        return {
            "bad_price": ~is_positive(round_money(standard_value(source, "unit_price")))
        }
    if source.name == TRANSACTIONS.name:
        return {
            "missing_reference": reduce(
                or_, map(F.isnull, source.columns_of(ColumnKind.ID)[1:])
            ),
            "bad_timestamp": standard_value(source, "transaction_ts").isNull(),
            "bad_quantity": ~is_positive(standard_value(source, "quantity")),
            "bad_price": ~is_positive(standard_value(source, "unit_price")),
        }
    return {}


@built_once
def is_valid(source: Source) -> Column:
    """Return a predicate that is true when a raw row has a non-null key and matches no rejection rule."""
    return ~reduce(or_, get_rejection_rules(source).values(), F.isnull(source.key))


@built_once
def repaired_total() -> Column:
    """Return a standardized sale's rounded total if positive, else recompute it from quantity, price and discount."""
    total = F.col("total_amount")
    computed_total = net_amount(
        F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    )
    return F.when(total > 0, round_money(total)).otherwise(computed_total)


@built_once
def reporting_periods(time: str) -> dict[str, Column]:
    """Derive the UTC reporting date and month from the timestamp column `time`."""
    transaction_date = utc_date(time)
    return {
        "transaction_date": transaction_date,
        "year_month": month_label(transaction_date),
    }


def standardize_sales(raw: DataFrame, source: Source = TRANSACTIONS) -> DataFrame:
    """Standardize sales and repair their totals without filtering rows."""
    return standardize_columns(raw, source).withColumn("total_amount", repaired_total())


def conform_transactions(raw: DataFrame, source: Source = TRANSACTIONS) -> DataFrame:
    """Validate and standardize transactions without deduplicating. Supports streaming."""
    return standardize_sales(raw.filter(is_valid(source)), source).withColumns(
        reporting_periods("transaction_ts")
    )


def conform_products(raw: DataFrame) -> DataFrame:
    """Validate and standardize products without deduplicating."""
    valid_df = standardize_columns(raw.filter(is_valid(PRODUCTS)), PRODUCTS)
    return valid_df.withColumns(
        {
            column: round_money(column)
            for column in PRODUCTS.columns_of(ColumnKind.NUMBER)
        }
    )


def conform_customers(raw: DataFrame, population: DataFrame) -> DataFrame:
    """Standardize customers without deduplicating, imputing missing ages with the mean of the raw `population`."""
    return impute_mean(
        standardize_columns(raw, CUSTOMERS), "age", population, FALLBACK_AGE
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Return one valid row per transaction ID, with defaults applied, a repaired total and reporting periods."""
    return conform_transactions(deduplicate_raw(raw, TRANSACTIONS))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Clean like `clean_transactions`, but prune payment method and channel so they are neither read nor shuffled.

    These two columns are the last tie-breakers in deduplication, so pruning them affects no other value.
    """
    return conform_transactions(
        deduplicate_raw(raw.select(*SALES.columns), SALES), SALES
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Return one row per product with a positive price, with text standardized and amounts rounded to the cent."""
    return conform_products(deduplicate_raw(raw, PRODUCTS))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Return one row per customer, imputing missing ages with the mean of all raw rows, including duplicates."""
    return conform_customers(deduplicate_raw(raw, CUSTOMERS), population=raw)


def clean_stores(raw: DataFrame) -> DataFrame:
    """Return one row per store, with standardized text and a parsed opening date."""
    return standardize_columns(deduplicate_raw(raw, STORES), STORES)


CLEANERS = {
    TRANSACTIONS: clean_transactions,
    PRODUCTS: clean_products,
    CUSTOMERS: clean_customers,
    STORES: clean_stores,
}
