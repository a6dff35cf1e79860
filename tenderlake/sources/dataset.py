"""Readers for a dataset: a folder of input tables stored as ``<name>.parquet``.

Each package's ``queries`` module runs that package's jobs against a dataset. The queries
treat it as read-only and write any output to a scratch warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake import schemas
from tenderlake.sources.extracts import read_extract

# Default reference date that queries use as the current date.
AS_OF = date(2026, 3, 1)


def landing_path(data_dir: str) -> str:
    """Return the landing table's path, for registering it in a scratch warehouse."""
    return f"{data_dir}/raw_licitacoes.parquet"


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table populated by previous loads."""
    return spark.read.schema(schemas.LANDING).parquet(landing_path(data_dir))


def source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw notices with their payloads as JSON strings."""
    return read_extract(spark, f"{data_dir}/pncp_dados_brutos.parquet")


def read_nested_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notices whose payloads are already parsed into structs."""
    return read_extract(
        spark, f"{data_dir}/pncp_dados_aninhados.parquet", "nested-parquet"
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily delivery messages; ``lote`` is the delivery's batch number."""
    return read_extract(spark, f"{data_dir}/pncp_entregas.parquet", "deliveries")


def read_untyped_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flattened notices with uncast string values, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/licitacoes_texto.parquet")


def read_watched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keywords monitored by each profile."""
    path = f"{data_dir}/termos_monitorados.parquet"
    return spark.read.schema(schemas.WATCHED_TERMS).parquet(path)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user questions for the marts, with columns ``pergunta_id`` and ``pergunta``."""
    return spark.read.parquet(f"{data_dir}/perguntas_negocio.parquet")
