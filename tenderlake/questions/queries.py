"""Ad hoc and natural-language queries over a dataset's marts."""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.jobs import models
from tenderlake.plans import marts
from tenderlake.questions import adhoc, answers
from tenderlake.sources import dataset
from tenderlake.sources.dataset import AS_OF
from tenderlake.sources.warehouse import Warehouse

FREQUENT_BUYERS_SQL = """
    WITH frequent AS (
        SELECT regiao, orgao_esfera, count(*) AS agency_rows,
               sum(total_licitacoes) AS total_licitacoes,
               round(sum(valor_total), 2) AS valor_total
        FROM mart_por_orgao
        WHERE total_licitacoes >= :minimum
        GROUP BY regiao, orgao_esfera
    ),
    regions AS (SELECT regiao, sum(total_licitacoes) AS notices FROM mart_por_uf GROUP BY regiao)
    SELECT frequent.*,
           100 * total_licitacoes / regions.notices AS pct_of_region,
           100 * total_licitacoes
               / (SELECT sum(total_licitacoes) FROM mart_por_modalidade) AS pct_of_all
    FROM frequent JOIN regions USING (regiao)
"""

# Questions are parsed one at a time on the driver before any job runs, so cap the batch size.
MAX_QUESTIONS = 1_000


def mart_sql(spark: SparkSession, data_dir: str, minimum: int = 5) -> DataFrame:
    """Compute frequent buyers' share of each region's notices using ad hoc SQL."""
    models.run_models(dataset.landing(spark, data_dir), Warehouse.scratch(spark), AS_OF)
    return adhoc.run_sql(spark, FREQUENT_BUYERS_SQL, {"minimum": minimum})


def ask_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer user questions in Portuguese, with formatted numbers and BRL amounts."""
    unique_df = (
        dataset.read_questions(spark, data_dir).groupBy("pergunta").min("pergunta_id")
    )
    questions = [
        r.pergunta
        for r in unique_df.orderBy("min(pergunta_id)").take(MAX_QUESTIONS + 1)
    ]
    if len(questions) > MAX_QUESTIONS:
        raise ValueError(f"ask at most {MAX_QUESTIONS} different questions at a time")
    models.run_models(dataset.landing(spark, data_dir), Warehouse.scratch(spark), AS_OF)
    return answers.ask_all(spark, questions)


def top_modality_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the procurement method with the highest total estimated value."""
    methods = models.build_mart(dataset.landing(spark, data_dir), marts.METHOD, AS_OF)
    return adhoc.top_method_by_value(methods)


def sort_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows of the agency mart by notice count."""
    agencies = models.build_mart(dataset.landing(spark, data_dir), marts.AGENCY, AS_OF)
    return adhoc.rank_by_volume(agencies, marts.AGENCY)
