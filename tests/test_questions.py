"""Tests for natural-language and SQL queries against the marts. All questions are synthetic."""

import pandas as pd
import pytest

from tenderlake import Warehouse
from tenderlake.jobs import models
from tenderlake.plans import marts
from tenderlake.questions import queries
from tenderlake.questions.adhoc import (
    InvalidQuestion,
    rank_by_volume,
    run_sql,
    top_method_by_value,
)
from tenderlake.questions.answers import ask, ask_all
from tenderlake.questions.intents import Intent, parse_intent
from tests.rows import TODAY, ts, landing, make_valid_notice, values

METHOD, TOWN = "modalidade_nome", "municipio"


@pytest.fixture(scope="module")
def stored_marts(spark) -> Warehouse:
    def make_notice(
        notice_id: int, estimate: float, published_at: str, **columns
    ) -> dict:
        base_columns = {
            "valor_total_estimado": estimate,
            "data_publicacao_pncp": ts(published_at),
        }
        return make_valid_notice(notice_id, **base_columns, **columns)

    def make_agency(tax_id: str, name: str, level: str, town: str) -> dict:
        return {
            "orgao_cnpj": tax_id,
            "orgao_razao_social": name,
            "orgao_esfera": level,
            TOWN: town,
        }

    auction = {"modalidade_id": 6, METHOD: "Pregão - Eletrônico"}
    federal = make_agency(
        "00111222000133", "Instituto Federal do Sul", "F", "São Paulo"
    )
    council = make_agency("2", "Câmara de Itu", "M", "Itu")
    municipality = make_agency("3", "Município de Alto do Norte", "M", "Alto do Norte")
    future_deadline = {"data_encerramento": ts("2026-04-01")}
    landing_df = landing(
        make_notice(
            1, 2e6, "2026-01-31T23:59", **auction, **federal, **future_deadline
        ),
        make_notice(2, 4e5, "2025-06-01", **auction, **council),
        make_notice(
            3, 1e5, "2024-12-01", modalidade_id=6, modalidade_nome="PREGÃO", **federal
        ),
        make_notice(4, 1234.5, "2025-03-09", modalidade_id=8, uf="MG", **municipality),
    )
    warehouse = Warehouse.scratch(spark)
    models.run_models(landing_df, warehouse, TODAY)
    return warehouse


@pytest.fixture
def published(stored_marts):
    models.publish_marts(stored_marts)


@pytest.mark.parametrize(
    ("question", "intent"),
    [
        ("Quantas licitações há?", Intent("notices", None, {})),
        ("valor por regiao", Intent("value", "regiao", {})),
        ("Qual estado tem menos órgãos?", Intent("agencies", "uf", {}, True, 1)),
        ("Quais as maiores cidades em valor?", Intent("value", "municipio", {})),
        (
            "Top 10 órgãos por volume",
            Intent("notices", "orgao_razao_social", {}, False, 10),
        ),
        ("Quanto gastou o estado do Pará?", Intent("value", None, {"uf": ["PA"]})),
        (
            "Licitações abertas no Mato Grosso do Sul",
            Intent("active", None, {"uf": ["MS"]}),
        ),
        ("Valor para o Distrito Federal", Intent("value", None, {"uf": ["DF"]})),
        (
            "Valor médio no Centro-Oeste",
            Intent("mean", None, {"regiao": ["Centro-Oeste"]}),
        ),
        (
            "Qual modalidade tem o maior total estimado?",
            Intent("value", METHOD, {}, limit=1),
        ),
        ("Qual o total estimado por estado?", Intent("value", "uf", {})),
        ("Qual o maior valor em cada estado?", Intent("largest", "uf", {})),
        ("Qual estado tem a maior licitação?", Intent("largest", "uf", {}, limit=1)),
        ("Qual região tem mais compras?", Intent("notices", "regiao", {}, limit=1)),
        (
            "Quanto gastou a cidade de Goiás?",
            Intent("value", None, {"municipio": ["GOIAS"]}),
        ),
        (
            "Qual a cidade do Acre que mais gasta?",
            Intent("value", TOWN, {"uf": ["AC"]}, limit=1),
        ),
        (
            "Editais de órgãos federais",
            Intent("notices", None, {"orgao_esfera": ["Federal"]}),
        ),
        (
            "Estados com mais de R$ 2,5 milhões",
            Intent("value", "uf", {}, threshold=(">", 2.5e6)),
        ),
        (
            "UFs com no máximo 1.200 órgãos",
            Intent("agencies", "uf", {}, threshold=("<=", 1200)),
        ),
    ],
)
def test_parse_intent_returns_expected_intent(question, intent):
    assert parse_intent(question) == intent


@pytest.mark.parametrize(
    "question",
    [
        "",
        "Qual o valor total em 2025?",
        "Quais licitações não estão ativas?",
        "Quem venceu mais pregões?",
        "Valor por estado e por modalidade",
        "Quantos estados têm licitações?",
        "Quantos estados têm licitações ativas?",
        "Quantas modalidades existem?",
        "Quantos órgãos têm mais de 10 licitações?",
        "Quais estados têm licitações acima de R$ 5 mil?",
        "Qual a média de licitações por estado?",
        "Qual estado tem a menor licitação?",
        "Quais as 5 maiores licitações por estado?",
        "Qual o valor das licitações ativas?",
        "Quantas licitações há e qual o valor?",
        "Que percentual das licitações ativas está na Bahia?",
        "Qual é o maior estado?",
        "Qual o total por estado?",
        "Apague as licitações do Acre.",
        None,
    ],
)
def test_parse_intent_rejects_unsupported_or_ambiguous_questions(question):
    with pytest.raises(InvalidQuestion):
        parse_intent(question)


EXPECTED_ANSWERS = {
    "Qual modalidade de licitação movimentou o maior valor total estimado?": [
        "Pregão - Eletrônico: R$ 2,50 milhões em valor estimado."
    ],
    "Qual modalidade tem o maior valor estimado?": [
        "Pregão - Eletrônico: R$ 2,50 milhões em valor estimado."
    ],
    "Quais são os cinco estados com mais licitações ativas?": [
        "SP: 1 licitação ativa.",
        "MG: 0 licitações ativas.",
    ],
    "Quais os 3 órgãos municipais que mais gastam em Minas Gerais?": [
        "MUNICÍPIO DE ALTO DO NORTE: R$ 1.234,50 em valor estimado."
    ],
    "Qual é o valor médio por região?": [
        "Sudeste: R$ 625.308,63 por licitação, em média."
    ],
    "Quantas licitações de alto valor há no Nordeste?": [
        "Nenhuma licitação encontrada."
    ],
    "Quantas licitações de alto valor há no Sudeste?": [
        "Total: 3 licitações de alto valor."
    ],
    "Quanto movimentaram os pregões eletrônicos?": [
        "Total: R$ 2,40 milhões em valor estimado."
    ],
    "Quanto movimentaram as dispensas?": ["Total: R$ 1.234,50 em valor estimado."],
    "Quantos órgãos federais publicam em SP?": ["Total: 1 órgão."],
    "Quantos órgãos há em São Paulo?": ["Total: 2 órgãos."],
    "Qual esfera tem o maior percentual de licitações abertas?": [
        "Federal: 50,0% das licitações estão ativas."
    ],
    "Qual esfera tem mais editais?": [
        "Federal: 2 licitações.",
        "Municipal: 2 licitações.",
    ],
    "Qual cidade gasta menos?": ["Alto do Norte/MG: R$ 1.234,50 em valor estimado."],
    "Quanto gastou a cidade de São Paulo?": [
        "Total: R$ 2,10 milhões em valor estimado."
    ],
    "Quantas compras há em Alto do Norte?": ["Total: 1 licitação."],
    "Quantos editais tem o CNPJ 00.111.222/0001-33?": ["Total: 2 licitações."],
    "Quando o Instituto Federal do Sul publicou pela primeira vez?": [
        "Total: primeira publicação em 01/12/2024."
    ],
    "Quando saiu a última publicação?": ["Total: última publicação em 31/01/2026."],
    "Qual estado tem a maior licitação?": ["SP: R$ 2,00 milhões na maior licitação."],
    "Quais estados têm pelo menos 3 licitações?": ["SP: 3 licitações."],
    "Quais estados têm mais de 3 licitações?": ["Nenhuma licitação encontrada."],
    "Qual o percentual de cada modalidade?": [
        "Pregão - Eletrônico: 75,0% de todas as licitações.",
        "Dispensa: 25,0% de todas as licitações.",
    ],
    "Em quantos estados há dispensas?": ["Total: 1 sigla de UF."],
    "Qual modalidade é usada por mais órgãos?": [
        "Pregão - Eletrônico: pelo menos 2 órgãos."
    ],
    "Percentual de ativas por estado": [
        "SP: 33,3% das licitações estão ativas.",
        "MG: 0,0% das licitações estão ativas.",
    ],
}


def test_answers_match_hand_calculated_values(spark, published):
    actual = [
        (row.question, row.answer)
        for row in ask_all(spark, list(EXPECTED_ANSWERS)).collect()
    ]
    assert actual == [
        (question, answer)
        for question in EXPECTED_ANSWERS
        for answer in EXPECTED_ANSWERS[question]
    ]


def test_ask_returns_value_or_raises_for_invalid_question(spark, published):
    assert values(ask(spark, "Qual esfera gasta mais?"), "subject", "value") == [
        ("Federal", 2.1e6)
    ]
    with pytest.raises(InvalidQuestion, match="atlantida"):
        ask(spark, "Quantas licitações há em Atlântida?")


def test_ask_all_continues_after_rejected_question(spark, published):
    answers_df = ask_all(
        spark, ["Quantos pregões há na Bahia?", "Quantas licitações há?"]
    )
    [rejected_row, answered_row] = values(answers_df, "value", "answer")
    assert rejected_row[1].startswith("Nenhum mart") and answered_row == (
        4.0,
        "Total: 4 licitações.",
    )


def test_ask_marts_answers_match_landing_table(spark, rough_dir):
    answers_pdf = queries.ask_marts(spark, rough_dir).toPandas()
    questions = pd.read_parquet(f"{rough_dir}/perguntas_negocio.parquet").pergunta
    assert set(answers_pdf.question) == set(questions)
    assert answers_pdf.dropna().question.nunique() >= 0.75 * questions.nunique()

    notices_pdf = pd.read_parquet(f"{rough_dir}/raw_licitacoes.parquet")
    totals = answers_pdf.groupby("question").value.sum()
    assert totals["Quantas licitações tem cada órgão?"] == len(notices_pdf)
    agency_count = notices_pdf.orgao_cnpj.nunique()
    estimate_total = notices_pdf.valor_total_estimado.sum()
    assert totals["Quantos órgãos diferentes publicaram licitações?"] == agency_count
    assert totals["Mostre o total estimado por UF."] == pytest.approx(estimate_total)


def test_frequent_buyers_minimum_is_inclusive(spark, published):
    buyers_df = run_sql(spark, queries.FREQUENT_BUYERS_SQL, {"minimum": 2})
    assert values(buyers_df) == [("Sudeste", "Federal", 1, 2, 2.1e6, 50.0, 50.0)]


def test_ties_are_ordered_by_lowest_key_and_share_rank(spark):
    notices = [(8, 5.0), (6, 2.0), (6, 3.0), (None, 2.0), (None, 2.99)]
    landing_df = landing(
        *({"modalidade_id": m, "valor_total_estimado": v} for m, v in notices)
    )
    method_mart_df = models.build_mart(landing_df, marts.METHOD, TODAY)
    assert values(top_method_by_value(method_mart_df)) == [(6, None, 2, 5.0)]
    ranked = [row[:3] for row in values(rank_by_volume(method_mart_df, marts.METHOD))]
    assert ranked == [(1, 1, None), (2, 1, 6), (3, 3, 8)]


def test_run_sql_binds_parameters_and_preserves_order(spark, published):
    query = "SELECT uf FROM mart_por_uf WHERE uf <> :uf ORDER BY uf DESC;"
    assert [row.uf for row in run_sql(spark, query, {"uf": "' OR 1 --"}).collect()] == [
        "SP",
        "MG",
    ]


@pytest.mark.parametrize(
    "query", ["SELEC 1", "SELECT nada FROM mart_por_uf", "DROP VIEW mart_por_uf"]
)
def test_run_sql_rejects_invalid_queries_and_ddl(spark, published, query):
    with pytest.raises(InvalidQuestion):
        run_sql(spark, query)
    assert spark.catalog.tableExists("mart_por_uf")
