"""Ad hoc SQL and common ranking queries over the published marts."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.plans import marts


class InvalidQuestion(ValueError):
    """Raised when a question or SQL query is invalid or unsupported."""


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run a single parameterized query. Each ``:name`` is bound as a value, never interpolated.

    Statements with side effects are rejected. This is not a sandbox: a query can read anything
    the session can, so the deployment is responsible for access control.
    """
    try:
        # Only queries are valid inside parentheses, so wrapping rejects DDL and DML.
        return spark.sql(
            f"(\n{query.strip().removesuffix(';')}\n)", args=dict(parameters or {})
        )
    except AnalysisException as error:
        raise InvalidQuestion(str(error)) from error


def top_method_by_value(method_mart_df: DataFrame) -> DataFrame:
    """Return the procurement method with the highest total estimated value."""
    top_df = method_mart_df.orderBy(F.desc("valor_total"), *marts.METHOD_KEYS).limit(1)
    return top_df.select(*marts.METHOD_KEYS, "total_licitacoes", "valor_total")


def rank_by_volume(df: DataFrame, mart: marts.Mart) -> DataFrame:
    """Rank mart rows by descending notice count. Ties share a rank but get distinct positions."""
    volume_column = "total_licitacoes"
    volume_groups = OrderedGroups.of(
        df.select(*mart.keys, volume_column), [volume_column], mart.keys
    )
    # n notices yield fewer than sqrt(2n) distinct volumes, so this unpartitioned window is small.
    running_count = F.sum("count").over(Window.orderBy(F.desc(volume_column)))
    counts_df = volume_groups.rows.groupBy(volume_column).count()
    ranks_df = counts_df.select(
        volume_column, (running_count - F.col("count") + 1).alias("volume_rank")
    )
    ranked_df = skew_join(
        volume_groups.sum_before(tied_ahead=F.lit(1)).rows,
        materialize(ranks_df),
        [volume_column],
    )
    position = (F.col("volume_rank") + F.col("tied_ahead")).alias("position")
    return ranked_df.select(position, "volume_rank", *mart.keys, volume_column)
