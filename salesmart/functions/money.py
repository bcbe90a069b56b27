"""Exact money arithmetic.

Tables store amounts as doubles rounded to the cent. Summing doubles would make totals depend on row order,
so amounts are summed as integer cents in decimals, which support totals of up to 10^27. Prices and discounts use
their decimal representation, to 18 places. All rounding is half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_FRACTIONAL_DECIMAL_TYPE = "decimal(38,18)"
# At this precision, Spark reduces a product's scale to 6. Shifting by 12 digits preserves all 18 places.
_SHIFT_DIGITS = 12
# Below this limit, the floating-point error in amount * 100 is far less than half a cent.
_DOUBLE_SAFE_LIMIT = 1e12


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def round_money(amount: Column | str) -> Column:
    """Round the decimal representation to the cent: 2.675 gives 2.68, although its double is slightly smaller."""
    return F.round(amount, 2)


def net_amount(
    quantity: Column, price: Column, discount: Column, places: int = 2
) -> Column:
    """Return `quantity * price * (1 - discount)`, rounded once, by default to the cent.

    Falls back to double arithmetic from 10^20 upward, where adjacent doubles are thousands apart.
    """
    scaled_gross = F.try_multiply(
        quantity.cast("decimal(19,0)") * 10**_SHIFT_DIGITS,
        price.try_cast(_FRACTIONAL_DECIMAL_TYPE),
    )
    scaled_net = F.round(
        F.try_multiply(scaled_gross, 1 - discount.try_cast("decimal(37,18)")),
        places - _SHIFT_DIGITS,
    )
    exact_net = (scaled_net / 10 ** (_SHIFT_DIGITS - places)).cast(
        f"decimal({36 - places},0)"
    ) * F.expr(f"1E-{places}BD")
    return F.coalesce(exact_net.cast("double"), quantity * price * (1 - discount))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount that is already rounded to the cent to integer cents."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    # Both branches give the same result; the fast path avoids the decimal cast's double-to-string conversion.
    fast_path = F.when(
        F.abs(amount) < _DOUBLE_SAFE_LIMIT,
        F.rint(amount * 100).cast("long").cast(_INTEGER_DECIMAL_TYPE),
    )
    return fast_path.otherwise(
        (amount.cast("decimal(34,2)") * 100).cast(_INTEGER_DECIMAL_TYPE)
    )


def from_cents(cents: Column | str) -> Column:
    """Convert cents to the nearest double in currency units."""
    return ((F.col(cents) if isinstance(cents, str) else cents) / 100).cast("double")


def sum_amount_cents(quantity: Column, price: Column) -> Column:
    """Sum quantity times a positive, unrounded price, rounding the total once to integer cents."""
    # A price that overflows the decimal type has no fractional part anyway.
    fraction = F.zeroifnull(
        (price.try_cast(_FRACTIONAL_DECIMAL_TYPE) % 1).cast("decimal(18,18)")
    ).cast("decimal(18,18)")
    fraction_sum_cents = round_money(F.sum(quantity * fraction)) * 100
    return F.sum(quantity * to_cents(price - price % 1)) + fraction_sum_cents.cast(
        _INTEGER_DECIMAL_TYPE
    )


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer. Return null if the divisor is 0."""
    dividend = dividend.cast(_INTEGER_DECIMAL_TYPE)
    divisor = divisor.cast(_INTEGER_DECIMAL_TYPE)
    # Adding the remainder carries into the quotient exactly when the remainder is at least half the divisor.
    adjusted_dividend = dividend + F.try_mod(dividend, divisor)
    return F.try_divide(
        adjusted_dividend - F.try_mod(adjusted_dividend, divisor), divisor
    ).cast(_INTEGER_DECIMAL_TYPE)


def percentage(part: Column, total: Column) -> Column:
    """Return the ratio of two integers as a percentage to 2 decimal places, or null if `total` is 0."""
    return from_cents(rounded_ratio(part.cast(_INTEGER_DECIMAL_TYPE) * 10_000, total))


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change between two amounts in cents, or null if `previous` is null or 0."""
    return percentage(current - previous, previous)
