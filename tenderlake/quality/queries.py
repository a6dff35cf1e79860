"""Queries that run the data quality checks and audits on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans.staging import stage
from tenderlake.quality import audits, checks
from tenderlake.sources import dataset
from tenderlake.sources.warehouse import Warehouse

IDENTIFYING_COLUMNS = (
    "licitacao_id",
    "numero_controle_pncp",
    "uf",
    "orgao_cnpj",
    "modalidade_nome",
    "data_coleta",
)


def check_suite(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    """Run all nine staging checks, or only those of the given kind, and return the report."""
    selected_checks = [
        check for check in checks.STAGING_CHECKS if kind in (None, check.kind)
    ]
    return checks.run_checks(
        stage(dataset.landing(spark, data_dir)), selected_checks
    ).drop("checked_rows")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null checks."""
    return check_suite(spark, data_dir, checks.NOT_NULL)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness check on notice ids."""
    return check_suite(spark, data_dir, checks.UNIQUE)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the accepted-values checks on the label columns."""
    return check_suite(spark, data_dir, checks.ACCEPTED_VALUES)


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows that fail each check to a scratch table and return them."""
    staged_df = stage(dataset.landing(spark, data_dir))
    table = Warehouse.scratch(spark).table("failing_rows")
    table.replace(
        checks.failing_rows(staged_df, checks.STAGING_CHECKS, IDENTIFYING_COLUMNS)
    )
    return table.read()


def check_control_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate control numbers."""
    return audits.repeated_control_numbers(dataset.landing(spark, data_dir))


def check_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped codes that would be decoded as ``NOT_STATED``."""
    return audits.unknown_codes(dataset.landing(spark, data_dir))


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notices that violate each consistency rule."""
    return audits.contradictions(dataset.landing(spark, data_dir))


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the landing table."""
    return audits.profile(dataset.landing(spark, data_dir))


def reconcile_source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each id as ``source_only``, ``landing_only``, ``same`` or ``stale``."""
    return audits.reconcile(
        dataset.source(spark, data_dir), dataset.landing(spark, data_dir)
    )


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from publication to collection, by state and month."""
    return audits.collection_lag(dataset.landing(spark, data_dir))
