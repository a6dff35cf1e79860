"""The landing layer: flatten the source payload, cast its leaf fields and clean the text."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.functions import parsing, text
from tenderlake.operators.json_objects import parse_objects

BAD_TYPE = "bad_type"
MISSING_ID = "without_id"


def has_parsed_payload(source: DataFrame) -> bool:
    """Return whether the payload is a struct rather than a JSON string."""
    return isinstance(source.schema["dados_json"].dataType, StructType)


def flatten(source: DataFrame) -> DataFrame:
    """Add each payload leaf as a string under its landing name, and ``fault`` for parse errors."""
    if has_parsed_payload(source):
        no_error = F.lit(None).cast("string")
        df = source.withColumns({"parsed": F.col("dados_json"), "fault": no_error})
    else:
        df = parse_objects(source, "dados_json", schemas.PAYLOAD)
    leaves = {
        name: F.col(f"parsed.{path}").cast("string")
        for name, path in schemas.LEAF_PATHS.items()
    }
    return df.withColumns(leaves).drop("parsed")


@cache
def typed_leaf(name: str) -> Column:
    """Cast a flattened leaf field to its landing type, or to null if it cannot be parsed."""
    leaf = F.col(name)
    dtype = schemas.LANDING[name].dataType
    if dtype == schemas.INTEGER:
        return parsing.to_integer(leaf)
    if dtype == schemas.FLAG:
        return parsing.to_boolean(leaf)
    if dtype == schemas.AMOUNT:
        return parsing.to_amount(leaf)
    if dtype == schemas.TIMESTAMP:
        return parsing.to_timestamp(leaf, ignore_zone=True)
    return leaf


@cache
def cleaned(name: str) -> Column:
    """Return a flattened column, cast and normalized for the landing table."""
    value = typed_leaf(name) if name in schemas.LEAF_PATHS else F.col(name)
    if name in schemas.FREE_TEXT_COLUMNS:
        value = text.strip(text.decompose(value))
    elif name == "uf":
        value = F.upper(text.strip(value))
    elif name in schemas.leaf_columns_of_type(schemas.AMOUNT):
        value = F.coalesce(value, F.lit(0.0))
    return value.alias(name)


def validate(source: DataFrame, require_id: bool = False) -> DataFrame:
    """Flatten the source rows and add a rejection ``reason``, which is null for valid rows.

    A row is rejected for an unparseable payload or an invalid integer or boolean. With
    ``require_id``, used by loads keyed on id, a null id also rejects the row.
    """
    errors = [
        F.when(F.col(name).isNotNull() & typed_leaf(name).isNull(), BAD_TYPE)
        for name in schemas.leaf_columns_of_type(schemas.INTEGER, schemas.FLAG)
    ]
    if require_id:
        errors.append(F.when(F.col("id").isNull(), MISSING_ID))
    df = flatten(source).withColumn("reason", F.coalesce("fault", *errors))
    original = F.when(F.col("reason").isNotNull(), F.struct(*source.columns))
    return df.withColumn("original", original).drop("fault", "dados_json")


def clean(validated: DataFrame) -> DataFrame:
    """Normalize text and cast leaf fields. Invalid dates become null and invalid amounts zero."""
    return validated.select(*map(cleaned, order_landing_columns(validated.columns)))


def validate_and_clean(source: DataFrame, require_id: bool = False) -> DataFrame:
    """Validate and clean the source. Split the result with ``accepted_rows`` and ``rejected``."""
    return clean(validate(source, require_id))


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows, with the landing columns followed by any extra source columns."""
    return validated.where(F.col("reason").isNull()).drop("reason", "original")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their original source values and the ``reason``."""
    return validated.where(F.col("reason").isNotNull()).select("original.*", "reason")


def to_landing(source: DataFrame, require_id: bool = False) -> DataFrame:
    """Transform source rows into landing rows, dropping any that are rejected."""
    return accepted_rows(validate_and_clean(source, require_id))


def order_landing_columns(columns: Sequence[str]) -> list[str]:
    """Put landing columns first, in schema order, followed by the rest in their input order."""
    landing_cols = schemas.LANDING.names
    return [c for c in landing_cols if c in columns] + [
        c for c in columns if c not in landing_cols
    ]
