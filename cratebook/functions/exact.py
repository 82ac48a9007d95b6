"""Overflow-safe, order-independent sums and ratios of 64-bit measures.

Intermediate values are 38-digit decimals. An error is raised only if the final result overflows.
"""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to a decimal wide enough for any sum of 64-bit values."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def to_bigint_checked(value: Column) -> Column:
    """Cast a wide decimal to bigint, raising on overflow regardless of the session's ANSI mode."""
    overflows = ~value.between(-(2**63), 2**63 - 1)
    error = F.raise_error(F.lit("A total does not fit into 64 bits."))
    return F.when(overflows, error).otherwise(value.cast("bigint"))


def total(value: Column | str) -> Column:
    """Sum a group as a bigint, ignoring nulls. Return null if there are no non-null values."""
    return to_bigint_checked(F.sum(to_wide_decimal(value)))


def order_independent_hash(*columns: str) -> Column:
    """Aggregate a group's rows into a 63-bit hash that is independent of row order."""
    return (F.sum(to_wide_decimal(F.xxhash64(*columns))) % (2**63 - 1)).cast("bigint")


def row_total(columns: Iterable[str]) -> Column:
    """Sum columns row-wise as a wide decimal, treating null as 0."""
    return reduce(
        add, (to_wide_decimal(F.coalesce(name, F.lit(0))) for name in columns)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Compute a group's mean from its exact sum, unlike ``avg``, which accumulates doubles."""
    return safe_divide(F.sum(to_wide_decimal(value)), F.count(value))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Divide two integers exactly and round half away from zero. Return null if undefined.

    This avoids double rounding: decimal division already rounds, and rounding its result again
    turns 0.1234496 into 0.1235.
    """
    dividend = F.abs(to_wide_decimal(numerator)) * (2 * 10**decimals) + F.abs(
        to_wide_decimal(denominator)
    )
    divisor = F.abs(to_wide_decimal(denominator)) * 2
    unscaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    signed = F.when((numerator < 0) != (denominator < 0), -unscaled).otherwise(unscaled)
    scale_factor = F.lit(Decimal(1).scaleb(-decimals))
    return (signed.cast(f"decimal({36 - decimals},0)") * scale_factor).cast("double")
