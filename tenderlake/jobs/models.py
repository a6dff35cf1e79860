"""Publish the five models: two views over the landing table and three materialized marts."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions import numbers
from tenderlake.operators.ranking import top_n
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.plans import marts
from tenderlake.plans.enrichment import enrich
from tenderlake.plans.marts import MARTS, Mart
from tenderlake.plans.staging import stage
from tenderlake.session import run_concurrently
from tenderlake.sources.table import CommitMetadata
from tenderlake.sources.warehouse import Warehouse

STAGING = "st_licitacoes"
ENRICHED = "int_licitacoes_enriquecidas"
MODELS = (STAGING, ENRICHED, *MARTS)
LAYERS = {"staging": (STAGING,), "intermediate": (ENRICHED,), "marts": tuple(MARTS)}

PREVIEW_COLUMNS = (
    "id",
    "uf",
    "orgao_razao_social",
    "modalidade_nome",
    "valor_total_estimado",
    "data_encerramento",
)


def select_models(selection: Collection[str]) -> list[str]:
    """Resolve model and layer names to model names. An empty selection returns all models."""
    selected = {model for name in selection for model in LAYERS.get(name, [name])}
    if unknown := selected.difference(MODELS):
        raise ValueError(f"no such model or layer: {', '.join(sorted(unknown))}")
    return [model for model in MODELS if model in selected or not selected]


def run_models(
    landing_df: DataFrame,
    warehouse: Warehouse,
    today: date,
    selection: Collection[str] = (),
) -> list[str]:
    """Build the selected models without running data quality checks, and return their names.

    Views are lazy, so they are always published. Unselected marts are left unchanged.
    """
    selected = select_models(selection)
    store_marts(publish_views(stage(landing_df), today), warehouse, today, selected)
    return selected


def publish_views(staged: DataFrame, today: date) -> DataFrame:
    """Register the staging and enriched layers as temp views and return the enriched view."""
    spark = staged.sparkSession
    staged.createOrReplaceTempView(STAGING)
    enrich(spark.table(STAGING), today).createOrReplaceTempView(ENRICHED)
    return spark.table(ENRICHED)


@temporary_snapshots()
def store_marts(
    enriched: DataFrame,
    warehouse: Warehouse,
    today: date,
    names: Collection[str] = MODELS,
) -> None:
    """Overwrite the marts listed in ``names`` using a single scan of the notices."""
    selected_marts = [mart for mart in MARTS.values() if mart.name in names]
    totals = marts.to_totals(enriched)
    if len(selected_marts) > 1:
        totals = materialize(marts.aggregate_totals(totals))
    mart_dfs = {mart: mart.build(totals) for mart in selected_marts}
    replace_marts(mart_dfs, warehouse, {"today": today.isoformat()})


def replace_marts(
    mart_dfs: Mapping[Mart, DataFrame],
    warehouse: Warehouse,
    metadata: CommitMetadata | None = None,
) -> None:
    """Overwrite marts, staging all before committing any so a failed write changes none."""
    tables = {mart: warehouse.table(mart.name) for mart in mart_dfs}
    write_tasks = [partial(tables[mart].stage, mart_dfs[mart]) for mart in mart_dfs]
    for mart, load in zip(mart_dfs, run_concurrently(warehouse.spark, *write_tasks)):
        tables[mart].commit(load, append=False, notes=metadata)
    publish_marts(warehouse, mart_dfs)


def publish_marts(
    warehouse: Warehouse, selected_marts: Iterable[Mart] = MARTS.values()
) -> None:
    """Register mart tables as temp views."""
    for mart in selected_marts:
        warehouse.table(mart.name).read().createOrReplaceTempView(mart.name)


def read_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read a mart table, sorted by notice volume in descending order."""
    return mart.by_volume(warehouse.table(mart.name).read())


def get_mart_as_of_date(warehouse: Warehouse, mart: Mart) -> date:
    """Return the as-of date of the mart's latest refresh."""
    return date.fromisoformat(warehouse.table(mart.name).version().notes["today"])


def diff_mart_versions(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Return notice, active notice and value deltas for rows changed by the latest refresh.

    The current and previous versions are summed with opposite signs. After the first build,
    all rows are reported as added.
    """
    table = warehouse.table(mart.name)
    current_version = table.version()
    signed_df = table.read(current_version).withColumn("sign", F.lit(1))
    if current_version.number > 1:
        previous_df = table.read(table.version(current_version.number - 1))
        signed_df = signed_df.union(previous_df.withColumn("sign", F.lit(-1)))

    sign = F.col("sign")
    signed_value = numbers.multiply(numbers.to_exact_amount("valor_total"), sign)
    change = (
        F.when(F.sum(sign) > 0, "added")
        .when(F.sum(sign) < 0, "removed")
        .otherwise("changed")
    )
    diff_df = signed_df.groupBy(*mart.keys).agg(
        change.alias("change"),
        F.sum(sign * F.col("total_licitacoes")).alias("notices"),
        F.sum(sign * F.col("total_ativas")).alias("active_notices"),
        numbers.to_cents(numbers.total(signed_value)).alias("estimate_total"),
    )
    return diff_df.where("notices <> 0 OR active_notices <> 0 OR estimate_total <> 0")


def build_mart(landing_df: DataFrame, mart: Mart, today: date) -> DataFrame:
    """Build a mart directly from the landing table without writing it."""
    return mart.build(marts.to_totals(enrich(stage(landing_df), today)))


def measure_models(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return row, notice and active notice counts for published models.

    The notice and active notice counts should reconcile across models.
    """

    def compute_metrics(name: str) -> DataFrame:
        if name in MARTS:
            materialization = "table"
            notice_count = F.zeroifnull(F.sum("total_licitacoes"))
            active_count = F.zeroifnull(F.sum("total_ativas"))
        else:
            materialization = "view"
            notice_count = F.count("*")
            active_count = (
                F.count_if("is_ativa") if name == ENRICHED else F.lit(None).cast("long")
            )
        return spark.table(name).agg(
            F.lit(name).alias("model"),
            F.lit(materialization).alias("materialization"),
            F.count("*").alias("row_count"),
            notice_count.alias("notices"),
            active_count.alias("active_notices"),
        )

    return reduce(DataFrame.union, map(compute_metrics, names))


def preview_model(
    landing_df: DataFrame, name: str, today: date, limit: int = 20
) -> DataFrame:
    """Return a model's first rows in deterministic order, without writing or publishing it."""
    if name not in MODELS:
        raise ValueError(f"no such model: {name}")
    if name in MARTS:
        return (
            MARTS[name]
            .by_volume(build_mart(landing_df, MARTS[name], today))
            .limit(limit)
        )
    view_df = stage(landing_df) if name == STAGING else enrich(stage(landing_df), today)
    return top_n(view_df, view_df.columns, limit)


def preview_landing(landing_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the preview columns of the rows with the lowest ids, to sanity-check a load."""
    return top_n(landing_df.select(*PREVIEW_COLUMNS), PREVIEW_COLUMNS, limit)
