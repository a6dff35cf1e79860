"""Cast flat string rows, such as spreadsheet data, to the landing schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tenderlake import schemas
from tenderlake.functions import parsing
from tenderlake.plans.landing import order_landing_columns

# Columns in which a load records each row's validation result and outcome.
RESERVED_COLUMNS = ("reason", "original", "outcome")


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Cast columns by name to their landing types; ``reason`` names the first invalid one.

    Blank cells are cast to null. Unlike payload ingestion, invalid values are not coerced: one
    rejects the whole row. Split the result with ``landing.accepted_rows`` and ``landing.rejected``.
    """
    missing = [name for name in schemas.LANDING.names if name not in df.columns]
    if missing:
        raise ValueError(f"declared columns are missing: {', '.join(missing)}")
    if conflicts := [name for name in df.columns if name.lower() in RESERVED_COLUMNS]:
        raise ValueError(f"these column names are reserved: {', '.join(conflicts)}")

    cells = {field.name: F.col(field.name).cast("string") for field in schemas.LANDING}
    dtypes = {f.name: f.dataType for f in schemas.LANDING if f.dataType != schemas.TEXT}
    parsed = {
        f"_typed_{name}": _cast_cell(F.trim(cells[name]), dtype)
        for name, dtype in dtypes.items()
    }
    typed_cols = {name: F.col(f"_typed_{name}") for name in dtypes}
    cast_errors = [
        F.when(
            (F.trim(cells[name]) != "") & typed_cols[name].isNull(),
            f"{name} is not a valid {dtype.simpleString()}",
        )
        for name, dtype in dtypes.items()
    ]
    original = F.when(F.col("reason").isNotNull(), F.struct(*df.columns))
    validated = df.withColumns(parsed).withColumn("reason", F.coalesce(*cast_errors))
    typed_df = validated.withColumns(
        {**cells, **typed_cols, "original": original}
    ).drop(*parsed)
    return typed_df.select(*order_landing_columns(typed_df.columns))


def _cast_cell(cell: Column, dtype: DataType) -> Column:
    if dtype == schemas.AMOUNT:
        return parsing.to_amount(cell)
    if dtype == schemas.FLAG:
        return parsing.to_boolean(F.lower(cell))
    if dtype == schemas.TIMESTAMP:
        return parsing.to_timestamp(cell)
    return parsing.to_integer(cell, dtype)
