"""Row validation rules expressed as one array column of reason codes.

A rule set turns each row into ``reasons``: the distinct codes of every rule
the row breaks, sorted ascending.  An empty array means the row is accepted.
All checks are built-in expressions, so validation is a projection and never
leaves the JVM.

Codes:

* ``null:C``    key part C is NULL or blank.
* ``domain:C``  C is outside its value domain, compared without case.
* ``type:C``    a measure is not a plain number, or a postal code is not five digits.
* ``range:C``   quantity below one, discount outside [0, 1], ship date before order date.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.measures import (
    cleaned,
    is_below_one_integer,
    is_five_digits,
    is_plain_decimal,
    is_plain_integer,
    is_unit_fraction,
)

REASONS = "reasons"


@dataclass(frozen=True)
class Rules:
    """Declarative rule set for one feed."""

    required: tuple[str, ...]
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    decimals: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    positive_integers: tuple[str, ...] = ()
    fractions: tuple[str, ...] = ()
    five_digit: tuple[str, ...] = ()
    ordered_dates: tuple[tuple[str, str], ...] = ()


def _reason(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def reason_codes(rules: Rules) -> Column:
    """Sorted distinct reason codes for one row under ``rules``."""
    checks: list[Column] = []
    for c in rules.required:
        checks.append(_reason(_is_missing(c), f"null:{c}"))
    for c, allowed in rules.domains.items():
        v = cleaned(c)
        checks.append(_reason(v.isNotNull() & ~F.upper(v).isin([a.upper() for a in allowed]), f"domain:{c}"))
    for c in rules.decimals:
        v = cleaned(c)
        checks.append(_reason(v.isNotNull() & ~is_plain_decimal(v), f"type:{c}"))
    for c in rules.integers:
        v = cleaned(c)
        checks.append(_reason(v.isNotNull() & ~is_plain_integer(v), f"type:{c}"))
    for c in rules.positive_integers:
        v = cleaned(c)
        checks.append(_reason(v.isNotNull() & is_below_one_integer(v), f"range:{c}"))
    for c in rules.fractions:
        v = cleaned(c)
        checks.append(_reason(v.isNotNull() & ~is_unit_fraction(v), f"range:{c}"))
    for c in rules.five_digit:
        raw = F.col(c)
        checks.append(_reason(raw.isNotNull() & ~is_five_digits(F.trim(raw)), f"type:{c}"))
    for early, late in rules.ordered_dates:
        checks.append(_reason(F.col(late) < F.col(early), f"range:{late}"))
    # array_except drops the NULLs of passed checks and repeated codes; both it
    # and sort_array compile to Java, unlike lambda-based array functions.
    no_code = F.array(F.lit(None).cast("string"))
    return F.sort_array(F.array_except(F.array(*checks), no_code))


def _is_missing(c: str) -> Column:
    col = F.col(c)
    # Dates and numbers cannot be blank; text is judged after trimming.
    return col.isNull() | (F.trim(col.cast("string")) == F.lit(""))


def with_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    return df.withColumn(REASONS, reason_codes(rules))


def accepted(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.size(REASONS) == 0).drop(REASONS)


def rejected(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.size(REASONS) > 0)
