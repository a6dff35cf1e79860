"""Reports on upcoming deadlines, daily open notices and bid window durations."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.functions import dates, numbers
from tenderlake.plans import enrichment
from tenderlake.plans.staging import stage


def closing_soon(landing: DataFrame, today: date, days: int = 7) -> DataFrame:
    """Return high-value notices whose deadline is today or within the next ``days`` days."""
    is_due = enrichment.is_open(today) & ~enrichment.is_open(
        today + timedelta(days=days + 1)
    )
    # Filtering before staging lets the scan skip row groups by amount as well as by deadline.
    filtered = landing.where(
        is_due & (F.col("valor_total_estimado") >= rules.HIGH_VALUE_THRESHOLD)
    )
    return enrichment.enrich(stage(filtered), today).select(
        "licitacao_id",
        "regiao",
        "uf",
        "orgao_razao_social",
        "modalidade_nome",
        "objeto",
        "valor_total_estimado",
        "faixa_valor",
        "data_encerramento",
        "dias_para_encerramento",
        "link_sistema_origem",
    )


def count_open_notices_by_day(
    landing: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the count and value of open notices per region for each day in a date range.

    To avoid exploding each notice into one row per day, emit a positive delta on the day it opens
    and a negative delta on the day after it closes, then take a running sum.
    """
    if first_day > last_day:
        raise ValueError("the range ends before it begins")
    num_days = (last_day - first_day).days + 1
    published_offset = dates.days_between(
        F.lit(first_day), F.col("data_publicacao_pncp")
    )
    deadline_offset = dates.days_between(F.lit(first_day), F.col("data_encerramento"))

    def clamp_to_range(offset: Column) -> Column:
        # A notice that is never open gets an empty interval so that its region is still listed.
        offset = F.when(published_offset <= deadline_offset, offset).otherwise(0)
        return F.least(F.greatest(offset, F.lit(0)), F.lit(num_days)).cast("int")

    intervals = (
        stage(landing)
        .groupBy(
            enrichment.region().alias("regiao"),
            clamp_to_range(published_offset).alias("opens"),
            clamp_to_range(deadline_offset + 1).alias("closed"),
        )
        .agg(
            F.count("*").alias("notices"),
            numbers.total(numbers.to_exact_amount("valor_total_estimado")).alias(
                "estimate"
            ),
        )
    )
    events = [(F.lit(0), 0), (F.col("opens"), 1), (F.col("closed"), -1)]
    events = [
        F.struct(offset.alias("at"), F.lit(sign).alias("sign"))
        for offset, sign in events
    ]
    deltas = (
        intervals.select("*", F.inline(F.array(*events)))
        .where(F.col("at") < num_days)
        .groupBy("regiao", "at")
        .agg(
            F.sum(F.col("notices") * F.col("sign")).alias("notices"),
            numbers.total(numbers.multiply("estimate", F.col("sign"))).alias(
                "estimate"
            ),
        )
    )
    region_window = Window.partitionBy("regiao").orderBy("at")
    running_totals = deltas.select(
        "regiao",
        F.sequence("at", F.lead("at", 1, num_days).over(region_window) - 1).alias(
            "days"
        ),
        F.sum("notices").over(region_window).alias("open_notices"),
        numbers.running_total("estimate", region_window).alias("open_estimate"),
    )
    day = F.date_add(F.lit(first_day), "at").alias("day")
    daily_totals = running_totals.withColumn("at", F.explode("days"))
    return daily_totals.select("regiao", day, "open_notices", "open_estimate")


def bid_windows(
    landing: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact percentiles of the days from opening to deadline, by method and year.

    Durations are whole days, so the percentiles are derived from a histogram of durations.
    """
    opening = F.col("data_abertura_proposta")
    deadline = F.col("data_encerramento")
    keys = ("modalidade_id", "opening_year")
    durations = landing.where(deadline >= opening).withColumns(
        {
            "opening_year": dates.year_of(opening),
            "days": dates.days_between(opening, deadline),
        }
    )
    group_window = Window.partitionBy(*keys)
    histogram = durations.groupBy(*keys, "days").count()
    histogram = histogram.select(
        "*",
        F.sum("count").over(group_window).alias("notices"),
        F.sum("count").over(group_window.orderBy("days")).alias("up_to"),
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("up_to") * 100 >= F.col("notices") * percent
        return F.min(F.when(meets_threshold, F.col("days"))).alias(f"p{percent}_days")

    max_days = F.max("days").alias("max_days")
    return histogram.groupBy(*keys, "notices").agg(
        *map(compute_percentile, percents), max_days
    )
