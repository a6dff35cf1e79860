"""Queries that scan a dataset's source and load it into tables."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.keyed import filter_new_rows
from tenderlake.plans.landing import to_landing
from tenderlake.quality import audits
from tenderlake.session import new_scratch_path
from tenderlake.sources import dataset, extracts, sinks
from tenderlake.sources.warehouse import Warehouse


def scan_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six source columns, ordered by id."""
    return dataset.source(spark, data_dir).orderBy("id")


def scan_by_uf(spark: SparkSession, data_dir: str, uf: str = "SP") -> DataFrame:
    """Return the raw source rows for one state, ordered by id."""
    return extracts.filter_by_state(dataset.source(spark, data_dir), uf).orderBy("id")


def scan_sample(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the ``limit`` raw source rows with the lowest ids."""
    return extracts.sample_lowest_ids(dataset.source(spark, data_dir), limit)


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source sorted by id and return the rows with their positions."""
    path = new_scratch_path(spark, "ordered-extract")
    return extracts.write_in_id_order(dataset.source(spark, data_dir), path)


def anti_join_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery messages whose id is not in the landing table, including duplicates."""
    messages = dataset.read_deliveries(spark, data_dir).select(
        "entrega_id", "lote", "id"
    )
    return filter_new_rows(messages, dataset.landing(spark, data_dir), ["id"])


def load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite a populated landing table from the source and return the result."""
    table = Warehouse.scratch(spark, dataset.landing_path(data_dir)).landing
    table.replace(to_landing(dataset.source(spark, data_dir)))
    return table.read()


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all deliveries as one batch and return the landing table."""
    table = Warehouse.scratch(spark, dataset.landing_path(data_dir)).landing
    sinks.append_new(
        table, to_landing(dataset.read_deliveries(spark, data_dir)), ["id"]
    )
    return table.read()


def load_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a new landing table from an incremental load of the deliveries."""
    table = Warehouse.scratch(spark).landing
    sinks.append_new(
        table, to_landing(dataset.read_deliveries(spark, data_dir)), ["id"]
    )
    return table.read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landing table's rows, ids and latest collection time."""
    return audits.summarize_load(dataset.landing(spark, data_dir))
