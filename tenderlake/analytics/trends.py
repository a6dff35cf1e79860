"""Monthly notice volume trends and forecasts by state."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions import dates, numbers
from tenderlake.plans.staging import stage


def monthly_trend(landing: DataFrame) -> DataFrame:
    """Return monthly notice count and value per state, with growth rates and year-to-date value.

    Missing months between a state's first and last active months are filled with zeros.
    """
    month = F.col("month")
    state_window = Window.partitionBy("uf").orderBy(month)
    notices = stage(landing).withColumn(
        "month", dates.month_start(F.col("data_publicacao_pncp"))
    )
    monthly_totals = (
        notices.where(F.col("data_publicacao_pncp").isNotNull())
        .groupBy("uf", month)
        .agg(
            F.count("*").alias("notices"),
            numbers.unrounded_sum("valor_total_estimado").alias("estimate"),
        )
        .withColumn(
            "gap", dates.months_between(month, F.lead(month).over(state_window)) - 1
        )
    )
    offsets = F.explode(F.sequence(F.lit(0), F.zeroifnull("gap")))
    was_observed = (F.col("offset") == 0).cast("int")
    gap_filled = monthly_totals.withColumn("offset", offsets).select(
        "uf",
        F.add_months(month, "offset").alias("month"),
        (F.col("notices") * was_observed).alias("notices"),
        numbers.multiply("estimate", was_observed).alias("estimate"),
    )

    def compute_pct_change(lag_months: int) -> Column:
        previous_count = F.lag("notices", lag_months).over(state_window)
        return numbers.percentage(F.col("notices") - previous_count, previous_count)

    ytd_window = Window.partitionBy("uf", F.year(month)).orderBy(month)
    return gap_filled.select(
        "uf",
        month,
        "notices",
        numbers.to_double("estimate").alias("estimate_total"),
        compute_pct_change(1).alias("pct_change_month"),
        compute_pct_change(12).alias("pct_change_year"),
        numbers.running_total("estimate", ytd_window).alias("estimate_year_to_date"),
    )


def forecast_volume(
    landing: DataFrame, today: date, history_months: int = 24, months_ahead: int = 3
) -> DataFrame:
    """Forecast each state's volume by linear regression over the most recent complete months.

    The least-squares fit needs only two sums per state. Months without notices contribute zero
    to both, so no gap filling is required.
    """
    if history_months < 2 or months_ahead < 1:
        raise ValueError("a forecast needs two months of history and one month ahead")
    current_month = F.lit(today.replace(day=1))
    month_index = (
        dates.months_between(current_month, F.col("data_publicacao_pncp"))
        + history_months
    )
    horizon = F.col("ahead")
    scaled_variance = history_months**2 - 1

    def center_index(index: Column) -> Column:
        # Use half-month units to keep the arithmetic in integers until the final division.
        return 2 * index - (history_months - 1)

    history = stage(landing).where(month_index.between(0, history_months - 1))
    regression_sums = history.groupBy("uf").agg(
        F.count("*").alias("history_notices"),
        F.sum(center_index(month_index)).alias("tilt"),
    )
    trend_term = 3 * F.col("tilt") * center_index(horizon + history_months)
    forecast = (F.col("history_notices") * scaled_variance + trend_term) / (
        history_months * scaled_variance
    )
    return regression_sums.withColumn(
        "ahead", F.explode(F.lit(list(range(months_ahead))))
    ).select(
        "uf",
        F.add_months(current_month, horizon).alias("month"),
        "history_notices",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_notices"),
    )
