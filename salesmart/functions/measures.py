"""Business measures: aggregate expressions over clean sales, shared by all reporting tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.money import (
    from_cents,
    rounded_ratio,
    sum_amount_cents,
    to_cents,
)


def order_count() -> Column:
    """Return the number of orders. Clean sales have unique ids, so no distinct count is needed."""
    return F.count("*")


def units_sold() -> Column:
    """Return the total units sold."""
    return F.sum("quantity")


def revenue_cents() -> Column:
    """Return total revenue in integer cents, for exact downstream arithmetic."""
    return F.sum(to_cents("total_amount"))


def revenue() -> Column:
    """Return total revenue in currency units."""
    return from_cents(revenue_cents())


def gross_revenue_cents() -> Column:
    """Return total revenue before discounts, in integer cents."""
    return sum_amount_cents(F.col("quantity"), F.col("unit_price"))


def given_away() -> Column:
    """Return gross revenue (quantity times price) minus net revenue."""
    return from_cents(gross_revenue_cents() - revenue_cents())


def average_order_value(num_orders: Column | None = None) -> Column:
    """Return revenue per order, rounded to the cent. Pass `num_orders` if it differs from the row count."""
    return from_cents(
        rounded_ratio(
            revenue_cents(), order_count() if num_orders is None else num_orders
        )
    )


def distinct_customer_count() -> Column:
    """Return the exact number of distinct customer ids."""
    return F.count_distinct("customer_id")


def distinct_product_count() -> Column:
    """Return the exact number of distinct product ids."""
    return F.count_distinct("product_id")


def last_purchase_date() -> Column:
    """Return the date of the latest sale."""
    return F.max("transaction_date")
