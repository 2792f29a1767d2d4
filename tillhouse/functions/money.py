"""Exact decimal arithmetic. Every amount and mean is rounded once, half away from zero."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, try_mod

from tillhouse.functions.columns import ColumnOrName, as_column


class Amounts(NamedTuple):
    """The gross, discount and net amounts of an order line."""

    gross: Column
    discount: Column
    net: Column

    def rounded_to(self, data_type: str) -> "Amounts":
        """Round each amount independently to a decimal type. Amounts that overflow the type become null."""
        return Amounts(*(amount.try_cast(data_type) for amount in self))


def line_amounts(
    quantity: ColumnOrName, unit_price: ColumnOrName, discount_pct: ColumnOrName
) -> Amounts:
    """Compute unrounded order line amounts, for a discount under 1,000 percent with up to four decimal places.

    Casting the rate to seven digits keeps even an 18-digit price within Spark's maximum precision of 38, beyond which
    a product would silently lose scale.
    """
    gross = as_column(quantity) * as_column(unit_price)
    rate = (as_column(discount_pct) * Decimal("0.01")).try_cast("decimal(7,6)")
    return Amounts(gross, gross * rate, gross * (1 - rate))


def rounded_quotient(
    dividend: Column, count: Column, precision: int, scale: int
) -> Column:
    """Return ``dividend / count`` as a decimal with a scale of at most five, or null if the count is zero.

    Spark already rounds decimal quotients, and double rounding can be off by a cent. Subtracting the remainder first
    makes the division exact to ``scale + 1`` places, which is all the final rounding needs.
    """
    remainder = try_mod(dividend, count * Decimal(1).scaleb(-scale - 1))
    return try_divide(dividend - remainder, count).cast(f"decimal({precision},{scale})")


def total(amount: ColumnOrName, scale: int) -> Column:
    """Aggregate function: return the sum as a decimal with precision 38 and the given ``scale``."""
    return F.sum(amount).cast(f"decimal(38,{scale})")


def rounded_mean(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded to a decimal type."""
    return rounded_quotient(F.sum(value), F.count(value), precision, scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def unrounded_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean as a double. Uses the exact sum, so row order cannot affect the result."""
    return ratio(F.sum(value), F.count(value))


def percentage(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count``, to two decimal places, or null if the total is zero."""
    return rounded_quotient(count * 100, total_count, 5, 2)
