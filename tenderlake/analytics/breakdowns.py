"""Notice counts and value by location, buyer type and value band."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.functions import numbers
from tenderlake.plans import enrichment
from tenderlake.plans.staging import stage


def by_place(landing: DataFrame, today: date) -> DataFrame:
    """Roll up totals by town, state, region and country.

    The ``level`` column distinguishes subtotals from null locations. Notices are pre-aggregated
    to one row per agency and town before the rollup.
    """
    geo_cols = ("regiao", "uf", "municipio")
    notices = enrichment.enrich(stage(landing), today)
    agency_totals = notices.groupBy(*geo_cols, "orgao_cnpj").agg(
        F.count("*").alias("notices"),
        F.count_if("is_ativa").alias("active_notices"),
        numbers.unrounded_sum("valor_total_estimado").alias("estimate_total"),
    )
    level = F.get(
        F.lit(["town", "state", "region", "total"]), F.bit_count(F.grouping_id())
    )
    # Add a zero-count row so that empty input still produces a grand total.
    zero_row = landing.sparkSession.range(1).select(F.lit(0).alias("notices"))
    totals = agency_totals.unionByName(zero_row, allowMissingColumns=True).rollup(
        *geo_cols
    )
    totals = totals.agg(
        level.alias("level"),
        F.sum("notices").alias("notices"),
        F.sum("active_notices").alias("active_notices"),
        numbers.to_double(numbers.total("estimate_total")).alias("estimate_total"),
        F.count_distinct("orgao_cnpj").alias("agencies"),
    )
    totals = totals.where("notices > 0 OR level = 'total'").fillna(0)
    return totals.select("level", *totals.drop("level").columns)


def by_kind_of_buyer(landing: DataFrame) -> DataFrame:
    """Cube totals by government level, branch and price registration; null keys mark subtotals."""
    dimensions = ("orgao_esfera", "orgao_poder", "is_srp")
    notices = stage(landing)
    agency_totals = notices.groupBy(*dimensions, "orgao_cnpj").agg(
        F.count("*").alias("rows"),
        F.count_if(enrichment.is_high_value()).alias("high_value"),
        numbers.unrounded_sum("valor_total_estimado").alias("estimate"),
    )
    estimate = numbers.to_double(numbers.total("estimate"))
    return agency_totals.cube(*dimensions).agg(
        F.sum("rows").alias("notices"),
        F.sum("high_value").alias("high_value_notices"),
        estimate.alias("estimate_total"),
        (estimate / F.sum("rows")).alias("estimate_mean"),
        F.count_distinct("orgao_cnpj").alias("agencies"),
    )


def by_value_band(landing: DataFrame) -> DataFrame:
    """Return each method's distribution of notices across value bands, including empty bands."""
    notices = stage(landing).withColumn("band", enrichment.value_band())
    band_totals = notices.groupBy("modalidade_id", "band").agg(
        F.count("*").alias("notices"),
        numbers.to_double(numbers.unrounded_sum("valor_total_estimado")).alias(
            "estimate_total"
        ),
    )
    bands = [
        F.struct(
            F.lit(label).alias("faixa_valor"),
            F.lit(order).alias("band_order"),
            *[
                F.sum(F.when(F.col("band") == label, F.col(name)).otherwise(0)).alias(
                    name
                )
                for name in ("notices", "estimate_total")
            ],
        )
        for order, label in enumerate([rules.NOT_STATED, *rules.VALUE_BANDS], start=1)
    ]
    return (
        band_totals.groupBy("modalidade_id")
        .agg(F.array(*bands).alias("bands"), F.sum("notices").alias("all_bands"))
        .select("*", F.inline("bands"))
        .withColumn(
            "pct_of_method", numbers.percentage(F.col("notices"), F.col("all_bands"))
        )
        .drop("bands", "all_bands")
    )
