"""Parse strings into typed values. Invalid input returns null instead of raising an error.

Spark's casts are too permissive: they accept '1d' and 'NaN' as numbers, 'yes' as a boolean
and '2026' as a timestamp. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_integer(text: Column, kind: DataType | str = "int") -> Column:
    """Parse an optionally signed integer that fits in the data type ``kind``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def to_amount(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def to_boolean(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings 'true' and 'false'."""
    return F.when(text == "true", True).when(text == "false", False)


def to_timestamp(text: Column, ignore_zone: bool = False) -> Column:
    """Parse a valid ISO date with an optional time, which defaults to midnight.

    With ``ignore_zone``, a time zone suffix is accepted and dropped without shifting the time.
    """
    suffix = f"{_ZONE}?" if ignore_zone else ""
    return F.regexp_extract(text, rf"\A({_LOCAL_TIME}){suffix}\z", 1).try_cast(
        "timestamp_ntz"
    )
