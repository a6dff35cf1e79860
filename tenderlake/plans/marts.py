"""The three marts: notices by state, by procurement method and by agency.

Marts are built from *totals*: partial aggregates with the keys of all the marts and measures
that can be re-aggregated. Their finest grain is one notice. Because totals merge losslessly,
adding new notices to stored totals incrementally gives the same mart as a full rebuild.
Rounding happens once, when a mart is built.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions import dates, numbers

STATE_KEYS = ("uf", "uf_nome", "regiao")
METHOD_KEYS = ("modalidade_id", "modalidade_nome")
AGENCY_KEYS = (
    "orgao_cnpj",
    "orgao_razao_social",
    "orgao_esfera",
    "orgao_poder",
    "uf",
    "municipio",
    "regiao",
)
_ALL_KEYS = tuple(dict.fromkeys(AGENCY_KEYS + STATE_KEYS + METHOD_KEYS))

# The staged columns needed to build all three marts.
STAGED_INPUTS = (
    *(key for key in _ALL_KEYS if key != "regiao"),
    "valor_total_estimado",
    "data_publicacao_pncp",
    "data_encerramento",
)

# The aggregate function used to merge each measure.
_MEASURE_AGGREGATES = {
    "notices": F.sum,
    "high_value": F.sum,
    "estimate": numbers.total,
    "largest": F.max,
    "first_published": F.min,
    "last_published": F.max,
}


def to_totals(enriched: DataFrame) -> DataFrame:
    """Convert each notice to a totals row. ``open_until`` is an active notice's closing date."""
    estimate = F.col("valor_total_estimado")
    published = F.col("data_publicacao_pncp")
    return enriched.select(
        *_ALL_KEYS,
        F.when(F.col("is_ativa"), dates.day_of(F.col("data_encerramento"))).alias(
            "open_until"
        ),
        F.lit(1).cast("long").alias("notices"),
        F.col("is_alto_valor").cast("long").alias("high_value"),
        numbers.to_exact_amount(estimate).alias("estimate"),
        estimate.alias("largest"),
        published.alias("first_published"),
        published.alias("last_published"),
    )


def aggregate_totals(totals: DataFrame, keys: Sequence[str] = _ALL_KEYS) -> DataFrame:
    """Re-aggregate the totals by ``keys`` and ``open_until``."""
    measures = [
        aggregate(name).alias(name) for name, aggregate in _MEASURE_AGGREGATES.items()
    ]
    return totals.groupBy(*keys, "open_until").agg(*measures)


def roll_forward_totals(totals: DataFrame, today: date) -> DataFrame:
    """Roll earlier totals forward to ``today``, nulling ``open_until`` for expired deadlines."""
    open_until = F.col("open_until")
    return totals.withColumn(
        "open_until", F.when(open_until >= F.lit(today), open_until)
    )


def by_state(totals: DataFrame) -> DataFrame:
    """Aggregate notice volume, value and the percentage still open by state."""
    return totals.groupBy(*STATE_KEYS).agg(
        *_volume_and_value_measures(),
        numbers.to_cents(numbers.to_exact_amount(F.max("largest"))).alias(
            "valor_maximo"
        ),
        F.count_distinct("orgao_cnpj").alias("total_orgaos"),
        _active_percentage(),
    )


def by_method(totals: DataFrame) -> DataFrame:
    """Aggregate volume, value, state and agency counts, and notice share by procurement method."""
    # Two distinct counts expand each input row threefold, so pre-aggregate first.
    agency_totals = aggregate_totals(totals, [*METHOD_KEYS, "uf", "orgao_cnpj"])
    methods = agency_totals.groupBy(*METHOD_KEYS).agg(
        *_volume_and_value_measures(),
        F.count_distinct("uf").alias("total_ufs"),
        F.count_distinct("orgao_cnpj").alias("total_orgaos"),
    )
    # An unpartitioned window is safe here, as there is only one row per method.
    methods = methods.withColumn(
        "everything", F.sum("total_licitacoes").over(Window.partitionBy())
    )
    share = numbers.rounded_percentage(
        F.col("total_licitacoes"), F.col("everything"), 2
    )
    return methods.withColumn("pct_do_total", share).drop("everything")


def by_agency(totals: DataFrame) -> DataFrame:
    """Aggregate volume, value and publication date range by contracting agency and municipality."""
    return totals.groupBy(*AGENCY_KEYS).agg(
        *_volume_and_value_measures(),
        F.min("first_published").alias("primeira_publicacao"),
        F.max("last_published").alias("ultima_publicacao"),
        _active_percentage(),
    )


def _active_count() -> Column:
    return F.sum(F.when(F.col("open_until").isNotNull(), F.col("notices")).otherwise(0))


def _active_percentage() -> Column:
    return numbers.rounded_percentage(_active_count(), F.sum("notices"), 1).alias(
        "pct_ativas"
    )


def _volume_and_value_measures() -> list[Column]:
    total_estimate = numbers.total("estimate")
    return [
        F.sum("notices").alias("total_licitacoes"),
        _active_count().alias("total_ativas"),
        F.sum("high_value").alias("total_alto_valor"),
        numbers.to_cents(total_estimate).alias("valor_total"),
        numbers.mean_to_cents(total_estimate, F.sum("notices")).alias("valor_medio"),
    ]


@dataclass(frozen=True)
class Mart:
    """A mart's published name, its keys, and the function that builds it from totals."""

    name: str
    keys: Sequence[str]
    build: Callable[[DataFrame], DataFrame]

    def by_volume(self, df: DataFrame) -> DataFrame:
        """Sort by descending notice count. Readers apply this, as files do not preserve order."""
        return df.orderBy(F.desc("total_licitacoes"), *self.keys)


STATE = Mart("mart_por_uf", STATE_KEYS, by_state)
METHOD = Mart("mart_por_modalidade", METHOD_KEYS, by_method)
AGENCY = Mart("mart_por_orgao", AGENCY_KEYS, by_agency)
MARTS = {mart.name: mart for mart in (STATE, METHOD, AGENCY)}
