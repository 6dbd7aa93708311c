"""Parsing of text measures into warehouse types.

Feeds deliver sales, quantity, discount and profit as untyped text.  A value
is judged after removing outer spaces; blank text counts as NULL.  Only plain
numbers are parsed: an optional minus sign, digits and, for decimals, an
optional point followed by digits.  Casts use ``try_cast`` so a value that is
too large for its type becomes NULL instead of failing the job, and decimal
casts round half away from zero to the column's scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal and plain integer text, ASCII digits only. They end at \z, as $ also matches before a last line feed.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"
# Plain decimals whose value lies in [0, 1]: signed zero, 0.x, or one.
UNIT_INTERVAL = r"^(-?0+(\.0+)?|0+\.[0-9]+|0*1(\.0+)?)\z"
# Plain integers whose value is below one: zero or any negative number.
BELOW_ONE_INTEGER = r"^(-[0-9]+|0+)\z"
FIVE_DIGITS = r"^[0-9]{5}\z"

# Warehouse types of the four measures.
SALES_TYPE = "decimal(15,2)"
QUANTITY_TYPE = "int"
DISCOUNT_TYPE = "decimal(5,4)"
PROFIT_TYPE = "decimal(15,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleaned(c: Column | str) -> Column:
    """Text with outer spaces removed; blank becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def is_plain_integer(t: Column) -> Column:
    """Optional minus sign followed by one or more ASCII digits."""
    return t.rlike(PLAIN_INTEGER)


def is_plain_decimal(t: Column) -> Column:
    """Optional minus sign, digits, and optionally a point followed by digits."""
    return t.rlike(PLAIN_DECIMAL)


def is_below_one_integer(t: Column) -> Column:
    """A plain integer whose value is below one: zero or negative."""
    return t.rlike(BELOW_ONE_INTEGER)


def is_unit_fraction(t: Column) -> Column:
    """A plain decimal whose value lies in [0, 1] (minus zero included)."""
    return t.rlike(UNIT_INTERVAL)


def is_five_digits(t: Column) -> Column:
    return t.rlike(FIVE_DIGITS)


def parse_decimal(c: Column | str, type_name: str) -> Column:
    t = cleaned(c)
    return F.when(is_plain_decimal(t), t.try_cast(type_name))


def parse_integer(c: Column | str, type_name: str = QUANTITY_TYPE) -> Column:
    t = cleaned(c)
    return F.when(is_plain_integer(t), t.try_cast(type_name))


def typed_measures(sales="sales", quantity="quantity", discount="discount", profit="profit") -> list[Column]:
    """The four measures typed and named ``sales, quantity, discount, profit``."""
    return [
        parse_decimal(sales, SALES_TYPE).alias("sales"),
        parse_integer(quantity).alias("quantity"),
        parse_decimal(discount, DISCOUNT_TYPE).alias("discount"),
        parse_decimal(profit, PROFIT_TYPE).alias("profit"),
    ]
