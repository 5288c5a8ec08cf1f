"""Exact decimal arithmetic for monetary amounts. Rounding is half-up (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(20,2)"

DISCOUNT_RANGE_ERROR = "A discount must be between 0 and 100 percent"


def sum_amount(amount: Column | str) -> Column:
    return F.sum(amount).cast(AMOUNT_TYPE)


def line_amount(quantity_col: str, price_col: str) -> Column:
    return (F.col(quantity_col) * F.col(price_col)).cast(AMOUNT_TYPE)


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean with enough precision to avoid double rounding; ``avg`` already rounds to six decimals."""
    return F.try_divide(sum_amount(amount), F.count(amount))


def scale_price(price: Column, factor: Decimal) -> Column:
    """Multiply ``price`` by ``factor`` and round to cents."""
    return F.round(price * F.lit(Decimal(str(factor))), 2)


def apply_discount(price: Column, percent: Decimal) -> Column:
    if not 0 <= percent <= 100:
        raise ValueError(f"{DISCOUNT_RANGE_ERROR}, not {percent}.")
    return scale_price(price, 1 - Decimal(str(percent)) / 100).cast(MONEY_TYPE)


def finite_or_null(price: Column) -> Column:
    """Replace NaN and infinite floating-point prices with null."""
    return F.when(F.abs(price) < float("inf"), price)


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as a currency string, e.g. ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))
