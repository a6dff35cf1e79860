"""Agency spend rankings and procurement activity over time.

The time series pre-aggregate notices by agency and day or month before applying window functions,
so window partition size is bounded by the date range, even for the busiest agency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions import dates, numbers
from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.ranking import top_n_per_group
from tenderlake.operators.skew import null_safe_join
from tenderlake.operators.snapshot import materialize
from tenderlake.plans.staging import stage

AGENCY = "orgao_cnpj"
PUBLISHED = "data_publicacao_pncp"


def top_buyers(landing: DataFrame, count: int = 10) -> DataFrame:
    """Return each state's top agencies by estimated value, with their share of the state total."""
    spend = materialize(_aggregate_spend(landing, "uf", AGENCY))
    total = numbers.to_double("estimate")
    state_total = numbers.to_double(numbers.total("estimate")).alias("state_total")
    top_agencies = top_n_per_group(spend, ["uf"], _order_by_estimate_desc(), count)
    return null_safe_join(
        top_agencies, spend.groupBy("uf").agg(state_total), ["uf"]
    ).select(
        "uf",
        "position",
        AGENCY,
        "notices",
        total.alias("estimate_total"),
        numbers.percentage(total, F.col("state_total")).alias("pct_of_state"),
    )


def spend_concentration(landing: DataFrame) -> DataFrame:
    """Rank all agencies by estimated value, with individual and cumulative shares of the total."""
    estimate = F.col("estimate")
    total = numbers.to_double("estimate")
    agencies = OrderedGroups.of(
        _aggregate_spend(landing, AGENCY), keys=[], order=_order_by_estimate_desc()
    )
    grand_total = agencies.rows.agg(numbers.to_double(numbers.total(estimate))).scalar()
    parts = {part: estimate[part] for part in ("within", "beyond")}
    running_total = F.struct(
        *[(F.col(part) + value).alias(part) for part, value in parts.items()]
    )
    return agencies.sum_before(ahead=F.lit(1), **parts).rows.select(
        AGENCY,
        (F.col("ahead") + 1).alias("position"),
        total.alias("estimate_total"),
        numbers.percentage(total, grand_total).alias("pct_of_total"),
        # Divide before scaling so that the last agency reaches exactly 100.
        (F.try_divide(numbers.to_double(running_total), grand_total) * 100).alias(
            "cumulative_pct"
        ),
    )


def rolling_spend(landing: DataFrame, days: int = 30) -> DataFrame:
    """Compute each agency's rolling notice count, value and distinct methods over ``days`` days.

    Notices add a positive delta on their publication day and a negative delta ``days`` later. A
    method is added on its first use and removed when its last use expires. Running sums of these
    deltas give all three metrics without collecting a set of methods.
    """
    day = F.col("day")
    daily = _get_published_notices(landing).groupBy(AGENCY, "modalidade_id", day)
    daily = daily.agg(F.count("*").alias("notices"), _sum_estimates()).repartition(
        AGENCY
    )
    method_window = Window.partitionBy(AGENCY, "modalidade_id").orderBy(day)

    def build_delta(effective_day: Column, sign: int, adjacent_day: Column) -> Column:
        overlaps = F.abs(F.datediff(day, adjacent_day.over(method_window))) < days
        is_boundary = F.col("modalidade_id").isNotNull() & ~F.coalesce(
            overlaps, F.lit(False)
        )
        return F.struct(
            effective_day.alias("day"),
            (F.col("notices") * max(sign, 0)).alias("published"),
            (F.col("notices") * sign).alias("notices"),
            numbers.multiply("estimate", sign).alias("estimate"),
            (is_boundary.cast("int") * sign).alias("methods"),
        )

    count_aggs = [
        F.sum(name).alias(name) for name in ("published", "notices", "methods")
    ]
    deltas = F.array(
        build_delta(day, 1, F.lag(day)),
        build_delta(F.date_add(day, days), -1, F.lead(day)),
    )
    agency_window = Window.partitionBy(AGENCY).orderBy(day)
    running_totals = (
        daily.select(AGENCY, deltas.alias("changes"))
        .select(AGENCY, F.inline("changes"))
        .groupBy(AGENCY, day)
        .agg(*count_aggs, numbers.total("estimate").alias("estimate"))
        .withColumns(
            {name: F.sum(name).over(agency_window) for name in ("notices", "methods")}
        )
        .withColumn("estimate", numbers.running_total("estimate", agency_window))
    )
    return running_totals.where(F.col("published") > 0).select(
        AGENCY,
        day,
        F.col("published").alias("notices"),
        F.col("notices").alias(f"notices_{days}d"),
        F.col("estimate").alias(f"estimate_{days}d"),
        F.col("methods").alias(f"methods_{days}d"),
    )


def activity_spells(landing: DataFrame, max_silence_days: int = 30) -> DataFrame:
    """Sessionize each agency's publications, splitting on gaps longer than ``max_silence_days``."""
    agency_window = Window.partitionBy(AGENCY).orderBy("day")
    gap = dates.days_between(F.lag("day").over(agency_window), F.col("day"))
    return (
        _get_published_notices(landing)
        .groupBy(AGENCY, "day")
        .agg(
            F.min(PUBLISHED).alias("first"),
            F.max(PUBLISHED).alias("last"),
            F.count("*").alias("n"),
        )
        .withColumn("silence", F.when(gap > max_silence_days, gap))
        .withColumn("spell", F.count("silence").over(agency_window) + 1)
        .groupBy(AGENCY, "spell")
        .agg(
            F.min("first").alias("first_publication"),
            F.max("last").alias("last_publication"),
            F.sum("n").alias("notices"),
            F.max("silence").alias("silent_days_before"),
        )
    )


def cohorts(landing: DataFrame) -> DataFrame:
    """Compute monthly agency retention, with cohorts defined by month of first publication."""
    month = F.col("month")
    cohort = F.col("cohort_month")
    active = F.col("active_agencies")
    return (
        _get_published_notices(landing)
        .select(AGENCY, dates.month_start(F.col("day")).alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy(AGENCY)))
        .groupBy(
            cohort,
            dates.months_between(cohort, month).cast("long").alias("months_since"),
        )
        .agg(F.count("*").alias("active_agencies"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max(active).over(Window.partitionBy(cohort)))
        .withColumn("active_pct", numbers.percentage(active, F.col("cohort_size")))
    )


def _sum_estimates() -> Column:
    return numbers.total(
        numbers.to_exact_amount(F.zeroifnull("valor_total_estimado"))
    ).alias("estimate")


def _order_by_estimate_desc() -> list[Column | str]:
    return [-numbers.to_double("estimate"), -F.col("estimate.within"), AGENCY]


def _aggregate_spend(landing: DataFrame, *keys: str) -> DataFrame:
    priced = landing.where(
        F.col(AGENCY).isNotNull() & (F.col("valor_total_estimado") > 0)
    )
    return (
        stage(priced)
        .groupBy(*keys)
        .agg(F.count("*").alias("notices"), _sum_estimates())
    )


def _get_published_notices(landing: DataFrame) -> DataFrame:
    published = landing.where(F.col(AGENCY).isNotNull() & F.col(PUBLISHED).isNotNull())
    return published.withColumn("day", dates.day_of(F.col(PUBLISHED)))
