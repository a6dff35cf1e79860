"""Builders for small synthetic test inputs. Unspecified columns default to null."""

import json
import uuid
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.operators.skew import HOT_KEY_SETTING

TODAY = date(2026, 3, 1)

# Exercise large-data code paths on small inputs: no auto-broadcast and a low hot-key threshold.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "5"}

ts = datetime.fromisoformat


def create_df(schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def landing(*rows: dict) -> DataFrame:
    return create_df(schemas.LANDING, list(rows))


def make_valid_notice(notice_id: int, **overrides) -> dict:
    """Build a landing row that passes every data quality check."""
    required = {"numero_controle_pncp": f"n{notice_id}", "uf": "SP", "orgao_cnpj": "1"}
    return {"id": notice_id, **required, "modalidade_nome": "Dispensa", **overrides}


def source(*rows: dict) -> DataFrame:
    return create_df(schemas.SOURCE, list(rows))


def collected(notice_id: int | None, when: str | None = None, **leaves) -> dict:
    """Build a source row whose JSON payload contains the given fields."""
    return {
        "id": notice_id,
        "data_coleta": when and ts(when),
        "dados_json": json.dumps(leaves),
    }


def make_deliveries_df(*batches: list[dict]) -> DataFrame:
    """Build one delivery per batch of source rows, numbering deliveries and messages from 1."""
    messages = [
        {"lote": batch_id, **row}
        for batch_id, rows in enumerate(batches, start=1)
        for row in rows
    ]
    numbered = [
        {"entrega_id": n, **message} for n, message in enumerate(messages, start=1)
    ]
    return create_df(schemas.DELIVERY, numbered)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted results, nulls first: scalars if one column is given, otherwise tuples.

    Selects all columns by default.
    """
    records = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records
