"""Mart refresh strategies that warn, block or quarantine when a data quality check fails."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.jobs import models
from tenderlake.jobs.ingest import FULL, LoadReport, ingest
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.plans import marts
from tenderlake.plans.enrichment import enrich
from tenderlake.plans.staging import stage
from tenderlake.quality import checks
from tenderlake.session import run_concurrently
from tenderlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when required data quality checks fail."""

    def __init__(self, failed_checks: Collection[str]):
        super().__init__(f"failed checks: {', '.join(failed_checks)}")


def record_checks(staged: DataFrame, warehouse: Warehouse) -> list[str]:
    """Run staging checks, append the report to ``check_reports`` and return failed check names."""
    reports_table = warehouse.table("check_reports")
    previous_version = reports_table.version()
    report_df = checks.run_checks(staged, checks.STAGING_CHECKS)
    reports_table.append(
        report_df.select(F.lit(previous_version.number + 1).alias("run"), "*")
    )

    report_df = reports_table.appended_between(
        previous_version, reports_table.version()
    )
    failure_counts = {
        row.check_name: row.failures for row in report_df.collect() if not row.passed
    }
    if failure_counts:
        log.warning("failed checks: %s", failure_counts)
    return sorted(failure_counts)


def run_batch(
    source: DataFrame, warehouse: Warehouse, today: date, mode: str = FULL
) -> tuple[LoadReport, list[str]]:
    """Ingest the source, rebuild the marts and return the load report and failed check names.

    Check failures are non-blocking.
    """
    report = ingest(source, warehouse, mode)
    landing_df = warehouse.landing.read()
    _, failed_checks = run_concurrently(
        warehouse.spark,
        lambda: models.run_models(landing_df, warehouse, today),
        lambda: record_checks(stage(landing_df), warehouse),
    )
    return report, failed_checks


def refresh_if_valid(
    staged: DataFrame,
    warehouse: Warehouse,
    today: date,
    selection: Collection[str] = (),
) -> list[str]:
    """Rebuild the marts only if every check passes, and return the names of any failed checks.

    ``selection`` lists marts or layers to rebuild (all by default). Other marts are unchanged.
    """
    selected = models.select_models(selection)
    failed_checks = record_checks(staged, warehouse)
    if not failed_checks:
        models.store_marts(
            models.publish_views(staged, today), warehouse, today, selected
        )
    return failed_checks


@temporary_snapshots()
def refresh_from_sound_rows(
    staged: DataFrame, warehouse: Warehouse, today: date
) -> None:
    """Quarantine notices that fail a check in ``set_aside`` and rebuild the marts from the rest."""
    valid_df, invalid_df = checks.split_by_checks(staged, checks.STAGING_CHECKS)
    required_columns = dict.fromkeys([*marts.STAGED_INPUTS, *checks.CHECKED_COLUMNS])
    _, mart_input_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("set_aside").replace(invalid_df),
        lambda: materialize(valid_df.select(*required_columns)),
    )
    if failed_checks := record_checks(mart_input_df, warehouse):
        raise ChecksFailed(failed_checks)
    models.store_marts(enrich(mart_input_df, today), warehouse, today)
