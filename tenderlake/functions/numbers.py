"""Monetary and percentage arithmetic that is independent of aggregation order.

An *exact amount* is a struct whose ``within`` field is a decimal that sums without rounding error.
Values that could overflow it, which only occur in bad data, are stored in the double field
``beyond`` instead and counted in ``outsized``. As a result, no finite amount fails a job or is
dropped, and groups without oversized values remain exact.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_PARTS = ("within", "beyond", "outsized")
# Digits reserved out of a decimal's 38 so that summing a trillion amounts cannot overflow.
_SUM_HEADROOM_DIGITS = 12


def to_exact_amount(amount: Column | str, decimals: int = 4) -> Column:
    """Convert a double to an exact amount with ``decimals`` decimal places."""
    amount = _to_column(amount)
    is_oversized = F.abs(amount) >= 10.0 ** (38 - decimals - _SUM_HEADROOM_DIGITS)
    return F.struct(
        F.when(is_oversized, 0)
        .otherwise(amount)
        .cast(f"decimal(38,{decimals})")
        .alias("within"),
        F.when(is_oversized, amount).otherwise(0).alias("beyond"),
        is_oversized.cast("long").alias("outsized"),
    )


def total(amounts: Column | str) -> Column:
    """Sum a group's exact amounts into an exact amount that can be re-aggregated."""
    return _map_parts(amounts, F.sum)


def unrounded_sum(amount: Column | str) -> Column:
    """Sum a group's doubles into an exact amount, preserving fractions of a cent."""
    return total(to_exact_amount(amount, decimals=12))


def running_total(amounts: Column | str, window: WindowSpec) -> Column:
    """Sum exact amounts over a window and return a double.

    Oversized amounts that are added and later subtracted leave no residual rounding error.
    """
    sums = _map_parts(amounts, lambda field: F.sum(field).over(window))
    return to_double(
        sums.withField("beyond", F.when(sums["outsized"] != 0, sums["beyond"]))
    )


def multiply(amount: Column | str, factor: Column | int) -> Column:
    """Multiply an exact amount by 1, 0 or -1."""
    factor = F.lit(factor)

    def apply_sign(field: Column) -> Column:
        # Branch on the sign because multiplying 38-digit decimals would reduce their scale.
        return F.when(factor > 0, field).when(factor < 0, -field).otherwise(0)

    return _map_parts(amount, apply_sign)


def to_double(amount: Column | str) -> Column:
    """Convert an exact amount to the nearest double."""
    amount = _to_column(amount)
    return amount["within"].cast("double") + F.zeroifnull(amount["beyond"])


def to_cents(amount: Column) -> Column:
    """Round an exact amount to two decimal places for output, with ties away from zero."""
    return F.round(amount["within"], 2).cast("double") + amount["beyond"]


def mean_to_cents(amount: Column, count: Column) -> Column:
    """Divide an exact amount by a count and round to cents, avoiding double rounding.

    Decimal division keeps only six places, which can round 0.0049999 up to 0.005. Subtracting
    the remainder first makes the quotient terminate exactly at the third decimal place.
    """
    remainder = F.try_mod(amount["within"], count * F.lit(Decimal("0.001")))
    mean = F.try_divide(amount["within"] - remainder, count)
    return F.round(mean, 2).cast("double") + F.try_divide(amount["beyond"], count)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def rounded_percentage(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return a ratio of counts as a percentage rounded half up, or null on a zero denominator."""
    scale = 10**decimals
    scaled_numerator = numerator.cast("long") * (200 * scale) + denominator
    return (
        F.call_function("div", scaled_numerator, F.nullif(denominator * 2, F.lit(0)))
        / scale
    )


def _map_parts(amount: Column | str, func: Callable[[Column], Column]) -> Column:
    return F.struct(*[func(_to_column(amount)[field]).alias(field) for field in _PARTS])


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
