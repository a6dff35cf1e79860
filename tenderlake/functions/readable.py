"""Format numbers, currency and dates for the Brazilian (pt-BR) locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (power of ten, singular name, plural name)
_MAGNITUDES = (
    (12, "trilhão", "trilhões"),
    (9, "bilhão", "bilhões"),
    (6, "milhão", "milhões"),
)


def count(value: Column) -> Column:
    """Format a count, e.g. 12345 as '12.345'."""
    return _format_number(value, 0)


def percent(value: Column) -> Column:
    """Format a percentage, e.g. 12.34 as '12,3%'."""
    return F.concat(_format_number(value, 1), F.lit("%"))


def reais(amount: Column) -> Column:
    """Format a BRL amount, e.g. 1234.5 as 'R$ 1.234,50' and 2500000 as 'R$ 2,50 milhões'."""
    branches = []
    for power, singular, plural in _MAGNITUDES:
        scaled = amount / 10**power
        unit = F.when(F.abs(F.round(scaled, 2)) < 2, singular).otherwise(plural)
        branches.append(
            F.when(
                F.abs(scaled) >= 1, F.concat_ws(" ", _format_number(scaled, 2), unit)
            )
        )
    return F.concat(F.lit("R$ "), F.coalesce(*branches, _format_number(amount, 2)))


def day(seconds: Column) -> Column:
    """Format epoch seconds as a date such as '31/12/2025', without time zone conversion."""
    date = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    return F.format_string("%02d/%02d/%d", F.day(date), F.month(date), F.year(date))


def _format_number(value: Column, decimals: int) -> Column:
    return F.translate(F.format_number(F.round(value, decimals), decimals), ",.", ".,")
