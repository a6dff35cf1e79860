"""The business layer: value bands, deadlines and regions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.functions import dates, labels


def enrich(staged: DataFrame, today: date) -> DataFrame:
    """Add the six derived business columns.

    ``today`` is passed in so that results stay consistent when a run crosses midnight or is
    rerun later.
    """
    days_left = dates.days_between(F.lit(today), F.col("data_encerramento"))
    age_days = dates.days_between(F.col("data_publicacao_pncp"), F.lit(today))
    return staged.withColumns(
        {
            "faixa_valor": value_band(),
            "is_ativa": F.coalesce(is_open(today), F.lit(False)),
            "is_alto_valor": is_high_value(),
            "dias_para_encerramento": F.when(is_open(today), days_left),
            "dias_desde_publicacao": age_days,
            "regiao": region(),
        }
    )


def value_band() -> Column:
    """Map the staged estimated value to its value band."""
    estimate = F.col("valor_total_estimado")
    band = labels.bucketize(estimate, rules.VALUE_BANDS)
    return F.when(estimate == 0, rules.NOT_STATED).otherwise(band)


def is_high_value() -> Column:
    """Return a predicate for estimated values at or above the high-value threshold."""
    return F.col("valor_total_estimado") >= rules.HIGH_VALUE_THRESHOLD


def is_open(as_of: date) -> Column:
    """Return a predicate for deadlines on or after ``as_of``, in a form that allows pushdown."""
    return F.col("data_encerramento") >= F.lit(as_of).cast("timestamp_ntz")


def region() -> Column:
    """Map the staged state code to its region."""
    return labels.decode(F.col("uf"), rules.STATE_TO_REGION, rules.NOT_STATED)
