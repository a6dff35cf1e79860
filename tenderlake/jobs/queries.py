"""Batch job entry points. Each runs against a dataset and returns its output."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.jobs import compaction, deliveries, merge, models, refresh, repair
from tenderlake.jobs.ingest import INCREMENTAL, ingest, quarantine
from tenderlake.plans import landing, marts
from tenderlake.plans.staging import stage
from tenderlake.quality import checks
from tenderlake.session import new_scratch_path, shuffle_partitions
from tenderlake.sources import dataset, extracts
from tenderlake.sources.dataset import AS_OF
from tenderlake.sources.warehouse import Warehouse


def ingest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the source and return the landing table."""
    return _ingest_and_read_landing(dataset.source(spark, data_dir))


def ingest_sample(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Load only the lowest ids, for debugging, and return the landing table."""
    return _ingest_and_read_landing(dataset.source(spark, data_dir), limit)


def ingest_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the source with pre-parsed payloads and return the landing table."""
    return _ingest_and_read_landing(dataset.read_nested_source(spark, data_dir))


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source as JSON Lines, load the export and return the landing table."""
    export_path = new_scratch_path(spark, "export")
    num_files = max(2, shuffle_partitions(spark))
    extracts.write_json_lines(dataset.source(spark, data_dir), export_path, num_files)
    return _ingest_and_read_landing(extracts.read_extract(spark, export_path, "json"))


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source rows with new ids to the existing landing table and return it."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    ingest(dataset.source(spark, data_dir), warehouse, INCREMENTAL)
    return warehouse.landing.read()


def ingest_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one source in full and the other incrementally, and return the landing table."""
    warehouse = Warehouse.scratch(spark)
    ingest(dataset.source(spark, data_dir), warehouse)
    ingest(dataset.read_nested_source(spark, data_dir), warehouse, INCREMENTAL)
    return warehouse.landing.read()


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into an empty landing table and return their row counts by outcome."""
    return _load_deliveries_and_read_log(spark, data_dir, strict=False).drop(
        "status", "faults"
    )


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's outcome in strict mode, where any rejected row fails the delivery."""
    log_df = _load_deliveries_and_read_log(
        spark, data_dir, strict=True
    ).withColumnRenamed("rejected", "bad_rows")
    return log_df.select("lote", "status", "bad_rows", "inserted", "table_rows")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source rows and return them with their rejection reason and payload."""
    warehouse = Warehouse.scratch(spark)
    quarantine(
        warehouse, landing.rejected(landing.validate(dataset.source(spark, data_dir)))
    )
    return warehouse.quarantine.read().select(
        "id", "data_coleta", "reason", "dados_json"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the untyped notices and return those that conform to the landing schema."""
    untyped_df = dataset.read_untyped_notices(spark, data_dir)
    return repair.load_untyped(
        untyped_df, Warehouse.scratch(spark), "typed_notices"
    ).read()


def landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the landing table and return it."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    deliveries.merge_deliveries(
        dataset.read_deliveries(spark, data_dir), warehouse, warehouse.landing
    )
    return warehouse.landing.read()


def landing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landing table by id and return it."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    repair.deduplicate_landing(warehouse)
    return warehouse.landing.read()


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery, compact the resulting small files and return the landing table."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    deliveries.load_deliveries(dataset.read_deliveries(spark, data_dir), warehouse)
    compaction.compact(warehouse.landing)
    return warehouse.landing.read()


def notice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of the delivered notices with its validity period."""
    deliveries_df = dataset.read_deliveries(spark, data_dir)
    return deliveries.store_history(deliveries_df, Warehouse.scratch(spark)).read()


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view."""
    models.publish_views(stage(dataset.landing(spark, data_dir)), AS_OF)
    return spark.table(models.STAGING)


def enriched_view(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Publish and return the enriched view, which adds the derived business columns."""
    return models.publish_views(stage(dataset.landing(spark, data_dir)), today)


def state_mart(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Write and return the mart of notices by state."""
    return _build_and_read_mart(spark, data_dir, marts.STATE, today)


def method_mart(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Write and return the mart of notices by procurement method."""
    return _build_and_read_mart(spark, data_dir, marts.METHOD, today)


def agency_mart(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Write and return the mart of notices by agency and municipality."""
    return _build_and_read_mart(spark, data_dir, marts.AGENCY, today)


def run_models(
    spark: SparkSession, data_dir: str, selection: Collection[str] = ()
) -> DataFrame:
    """Build the selected models (all five by default) and return their metrics."""
    landing_df = dataset.landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return models.measure_models(
        spark, models.run_models(landing_df, warehouse, AS_OF, selection)
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both view layers and return their metrics, without writing any tables."""
    return run_models(spark, data_dir, ["staging", "intermediate"])


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart tables and return their metrics."""
    return run_models(spark, data_dir, ["marts"])


def run_selected_model(
    spark: SparkSession,
    data_dir: str,
    selected: str = marts.STATE.name,
    days_later: int = 7,
) -> DataFrame:
    """Build all marts, rebuild one with a later as-of date and return metrics for each mart."""
    landing_df = dataset.landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    models.run_models(landing_df, warehouse, AS_OF)
    rebuilt = models.run_models(
        landing_df, warehouse, AS_OF + timedelta(days_later), [selected]
    )
    models.publish_marts(warehouse)
    return models.measure_models(spark, marts.MARTS).select(
        F.col("model").alias("mart"),
        F.col("model").isin(rebuilt).alias("rebuilt"),
        "row_count",
        "notices",
        "active_notices",
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart metrics for two quality-gated refreshes: on valid rows, then on all rows."""
    staged_df = stage(dataset.landing(spark, data_dir))
    warehouse = Warehouse.scratch(spark)

    def run_refresh(run_number: int, df: DataFrame) -> DataFrame:
        failed_checks = refresh.refresh_if_valid(df, warehouse, AS_OF)
        models.publish_marts(warehouse)
        return models.measure_models(spark, marts.MARTS).select(
            F.lit(run_number).alias("run"),
            F.col("model").alias("mart"),
            F.lit(len(failed_checks)).cast("long").alias("failed_checks"),
            F.lit(not failed_checks).alias("published"),
            "row_count",
            "notices",
        )

    valid_df, _ = checks.split_by_checks(staged_df, checks.STAGING_CHECKS)
    return run_refresh(1, valid_df).union(run_refresh(2, staged_df))


def refresh_selected_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart metrics after each of three weekly quality-gated refreshes.

    The first rebuilds all marts and the second rebuilds two, both from valid rows only. The third
    targets the remaining mart using all rows, and leaves it unchanged if a check fails.
    """
    staged_df = stage(dataset.landing(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    valid_df, _ = checks.split_by_checks(staged_df, checks.STAGING_CHECKS)
    runs = [
        (valid_df, ["marts"]),
        (valid_df, [marts.STATE.name, marts.AGENCY.name]),
        (staged_df, [marts.METHOD.name]),
    ]
    metrics_dfs = []
    for week, (df, selection) in enumerate(runs):
        today = AS_OF + timedelta(weeks=week)
        failed_checks = refresh.refresh_if_valid(df, warehouse, today, selection)
        outcome = "blocked" if failed_checks else "rebuilt"
        statuses = dict.fromkeys(models.select_models(selection), outcome)
        models.publish_marts(warehouse)
        metrics_dfs += [
            models.measure_models(spark, [name]).select(
                F.lit(week + 1).alias("run"),
                F.col("model").alias("mart"),
                F.lit(len(failed_checks)).cast("long").alias("failed_checks"),
                F.lit(statuses.get(name, "unselected")).alias("status"),
                F.lit(models.get_mart_as_of_date(warehouse, mart)).alias("as_of"),
                "row_count",
                "notices",
                "active_notices",
            )
            for name, mart in marts.MARTS.items()
        ]
    return reduce(DataFrame.union, metrics_dfs)


def refresh_marts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine notices that fail a check and return the method mart built from the rest."""
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_from_sound_rows(
        stage(dataset.landing(spark, data_dir)), warehouse, AS_OF
    )
    return models.read_mart(warehouse, marts.METHOD)


def source_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline end to end with a full load and return the agency mart."""
    warehouse = Warehouse.scratch(spark)
    refresh.run_batch(dataset.source(spark, data_dir), warehouse, AS_OF)
    return models.read_mart(warehouse, marts.AGENCY)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily incremental load, rebuild and quality checks, and return the state mart."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    refresh.run_batch(dataset.source(spark, data_dir), warehouse, AS_OF, INCREMENTAL)
    return models.read_mart(warehouse, marts.STATE)


def mart_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agency mart, merge in the source's new notices and return the result."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    merge.merge_new_notices(warehouse, AS_OF, [marts.AGENCY])
    ingest(dataset.source(spark, data_dir), warehouse, INCREMENTAL)
    merge.merge_new_notices(warehouse, AS_OF, [marts.AGENCY])
    return models.read_mart(warehouse, marts.AGENCY)


def mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the state mart before and after an incremental load of the source."""
    warehouse = Warehouse.scratch(spark, dataset.landing_path(data_dir))
    models.run_models(warehouse.landing.read(), warehouse, AS_OF, [marts.STATE.name])
    ingest(dataset.source(spark, data_dir), warehouse, INCREMENTAL)
    models.run_models(warehouse.landing.read(), warehouse, AS_OF, [marts.STATE.name])
    return models.diff_mart_versions(warehouse, marts.STATE)


def preview_landing(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the six preview columns of the first landing rows."""
    return models.preview_landing(dataset.landing(spark, data_dir), limit)


def preview_model(
    spark: SparkSession, data_dir: str, model: str = marts.STATE.name, limit: int = 20
) -> DataFrame:
    """Return the first rows of a model without writing it."""
    return models.preview_model(dataset.landing(spark, data_dir), model, AS_OF, limit)


def preview_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the enriched view."""
    return preview_model(spark, data_dir, models.ENRICHED)


def _ingest_and_read_landing(source: DataFrame, limit: int | None = None) -> DataFrame:
    warehouse = Warehouse.scratch(source.sparkSession)
    ingest(source, warehouse, limit=limit)
    return warehouse.landing.read()


def _load_deliveries_and_read_log(
    spark: SparkSession, data_dir: str, strict: bool
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    deliveries.load_deliveries(
        dataset.read_deliveries(spark, data_dir), warehouse, strict
    )
    return deliveries.get_delivery_log(warehouse).read().orderBy("lote")


def _build_and_read_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart, today: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    models.run_models(dataset.landing(spark, data_dir), warehouse, today, [mart.name])
    return models.read_mart(warehouse, mart)
