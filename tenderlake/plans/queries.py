"""Queries that isolate each transformation, for tracing a value back to the step that produced it.

They select from the same plans that the jobs run, so the two cannot drift apart, and
Catalyst prunes each query to the columns that its transformation needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.functions import text
from tenderlake.plans import landing, marts, staging
from tenderlake.plans.enrichment import enrich
from tenderlake.sources import dataset


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag source rows that have a payload, with a ``fault`` if it is not a JSON object."""
    has_payload = F.col("dados_json").isNotNull().alias("has_payload")
    return landing.flatten(dataset.source(spark, data_dir)).select(
        "id", has_payload, "fault"
    )


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the source into landing rows without loading them."""
    return landing.to_landing(dataset.source(spark, data_dir))


def json_top_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload's top-level fields."""
    return landing_rows(spark, data_dir).select("id", *_leaf_columns_under(""))


def json_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload's nested agency and unit fields."""
    leaf_columns = _leaf_columns_under("orgaoEntidade", "unidadeOrgao")
    return landing_rows(spark, data_dir).select("id", *leaf_columns)


def json_optional_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the legal basis, whose parent object is often missing or empty."""
    return landing_rows(spark, data_dir).select(
        "id", *_leaf_columns_under("amparoLegal")
    )


def drop_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source columns of the accepted rows, without the payload."""
    validated_df = landing.validate(dataset.source(spark, data_dir))
    return landing.accepted_rows(validated_df).drop(*schemas.LEAF_PATHS)


def reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untyped notices with the landing columns first."""
    untyped_df = dataset.read_untyped_notices(spark, data_dir)
    return untyped_df.select(*landing.order_landing_columns(untyped_df.columns))


def text_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from the landing table's free-text columns."""
    stripped_columns = [
        text.strip(F.col(name)).alias(name) for name in schemas.FREE_TEXT_COLUMNS
    ]
    return dataset.landing(spark, data_dir).select("id", *stripped_columns)


def text_nfd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's free-text columns, stripped and normalized to Unicode NFD."""
    return landing_rows(spark, data_dir).select("id", *schemas.FREE_TEXT_COLUMNS)


def uf_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and uppercase the source's state codes."""
    return dataset.source(spark, data_dir).select("id", landing.cleaned("uf"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four timestamp columns; invalid values become null."""
    return landing_rows(spark, data_dir).select("id", *staging.TIMESTAMP_COLUMNS)


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two amount columns; invalid or missing values become zero."""
    return landing_rows(spark, data_dir).select(
        "id", *schemas.leaf_columns_of_type(schemas.AMOUNT)
    )


def rename_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging layer's renamed columns and timestamps."""
    return _select_enriched(spark, data_dir, "is_srp", *staging.TIMESTAMP_COLUMNS)


def text_upper_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the state code and agency name."""
    return _select_enriched(spark, data_dir, *staging.UPPERCASE_COLUMNS)


def text_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces, but not tabs or line breaks, from the descriptions and legal basis."""
    return _select_enriched(spark, data_dir, *staging.TRIM_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the amounts and the price-registration flag with their defaults."""
    return _select_enriched(
        spark, data_dir, *schemas.leaf_columns_of_type(schemas.AMOUNT), "is_srp"
    )


def decode_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the government level code to its label."""
    return _select_enriched(spark, data_dir, "orgao_esfera")


def decode_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the government branch code to its label."""
    return _select_enriched(spark, data_dir, "orgao_poder")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from the publication date and the deadline."""
    date_part_columns = [
        f"{part}_{event}" for event in staging.DATE_PARTS for part in ("ano", "mes")
    ]
    return _select_enriched(spark, data_dir, *date_part_columns)


def value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimated value with its value band."""
    return _select_enriched(spark, data_dir, "valor_total_estimado", "faixa_valor")


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimated value with its high-value flag."""
    return _select_enriched(spark, data_dir, "valor_total_estimado", "is_alto_valor")


def flag_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deadline with a flag for whether the notice is still open."""
    return _select_enriched(spark, data_dir, "data_encerramento", "is_ativa")


def days_to_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deadline with the days remaining, if the notice is still open."""
    return _select_enriched(
        spark, data_dir, "data_encerramento", "dias_para_encerramento"
    )


def days_since_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication date with the days elapsed since then."""
    return _select_enriched(
        spark, data_dir, "data_publicacao_pncp", "dias_desde_publicacao"
    )


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each state code to its region."""
    return _select_enriched(spark, data_dir, "uf", "regiao")


def notices_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices at the grain of the agency mart."""
    return _select_mart_measures(spark, data_dir, marts.AGENCY, "total_licitacoes")


def flagged_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active notices and high-value notices per procurement method."""
    return _select_mart_measures(
        spark, data_dir, marts.METHOD, "total_ativas", "total_alto_valor"
    )


def total_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total estimated value per state."""
    return _select_mart_measures(spark, data_dir, marts.STATE, "valor_total")


def mean_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean estimated value per agency, counting missing estimates as zero."""
    return _select_mart_measures(spark, data_dir, marts.AGENCY, "valor_medio")


def largest_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum estimated value per state."""
    return _select_mart_measures(spark, data_dir, marts.STATE, "valor_maximo")


def reach_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct states and agencies per procurement method."""
    return _select_mart_measures(
        spark, data_dir, marts.METHOD, "total_ufs", "total_orgaos"
    )


def span_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last publication dates per agency."""
    return _select_mart_measures(
        spark, data_dir, marts.AGENCY, "primeira_publicacao", "ultima_publicacao"
    )


def share_per_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procurement method's percentage of all notices."""
    return _select_mart_measures(
        spark, data_dir, marts.METHOD, "total_licitacoes", "pct_do_total"
    )


def active_share_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each state's notices that are still open."""
    return _select_mart_measures(
        spark, data_dir, marts.STATE, "total_licitacoes", "total_ativas", "pct_ativas"
    )


def _leaf_columns_under(*parent_paths: str) -> list[str]:
    return [
        name
        for name, path in schemas.LEAF_PATHS.items()
        if path.rpartition(".")[0] in parent_paths
    ]


def _read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(staging.stage(dataset.landing(spark, data_dir)), dataset.AS_OF)


def _select_enriched(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _read_enriched(spark, data_dir).select("licitacao_id", *columns)


def _select_mart_measures(
    spark: SparkSession, data_dir: str, mart: marts.Mart, *measures: str
) -> DataFrame:
    return mart.build(marts.to_totals(_read_enriched(spark, data_dir))).select(
        *mart.keys, *measures
    )
