"""Queries that replay a dataset's deliveries through a streaming job and return its output.

Deliveries are replayed in two groups, so each job also restarts once from its checkpoint.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderlake.jobs.models import read_mart
from tenderlake.plans import marts
from tenderlake.sources import dataset
from tenderlake.sources.warehouse import Warehouse
from tenderlake.streaming import events, inbox, loads, monitors


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing table built by an insert-only load of new ids."""
    return _replay_into_warehouse(spark, data_dir, loads.land_new_ids).landing.read()


def stream_refresh_marts(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 15)
) -> DataFrame:
    """Return the state mart, refreshed as deliveries are loaded into the existing landing table."""
    landing_path = dataset.landing_path(data_dir)
    warehouse = _replay_into_warehouse(
        spark, data_dir, loads.keep_marts_current, landing_path, today=today
    )
    return read_mart(warehouse, marts.STATE)


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each delivered notice."""
    return loads.latest_versions_table(
        _replay_into_warehouse(spark, data_dir, loads.keep_latest_versions)
    ).read()


def stream_delivery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine data quality checks for each delivery."""
    return monitors.delivery_reports_table(
        _replay_into_warehouse(spark, data_dir, monitors.check_deliveries)
    ).read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct message counts by collection hour and state (``uf``)."""
    return monitors.hourly_volume(
        _replay_into_warehouse(spark, data_dir, monitors.count_hourly_volume)
    ).read()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late row counts by collection date, allowing a three-day delay."""
    return monitors.lateness_by_day(
        _replay_into_warehouse(spark, data_dir, monitors.divert_late_rows)
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all status change events for the delivered notices."""
    return events.status_events_table(
        _replay_into_warehouse(spark, data_dir, events.raise_status_changes)
    ).read()


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, today: date = dataset.AS_OF
) -> DataFrame:
    """Return one alert per profile and delivered open notice matching the profile's keywords."""
    terms_df = dataset.read_watched_terms(spark, data_dir)
    warehouse = _replay_into_warehouse(
        spark, data_dir, events.raise_keyword_alerts, terms=terms_df, today=today
    )
    return events.keyword_alerts_table(warehouse).read()


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    landing_path: str | None = None,
    **job_kwargs,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, landing_path)
    deliveries_df = dataset.read_deliveries(spark, data_dir)
    inbox.replay(deliveries_df, lambda messages: job(messages, warehouse, **job_kwargs))
    return warehouse
