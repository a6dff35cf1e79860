"""Tests for converting source and untyped rows to landing rows. Corrupt payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.plans import landing
from tenderlake.plans.conform import conform_to_schema
from tests.rows import ts, collected, create_df, source, values

pytestmark = pytest.mark.usefixtures("spark")


def screen_payloads(texts: list[str | None]) -> dict:
    source_df = source(*({"id": i, "dados_json": text} for i, text in enumerate(texts)))
    return {
        texts[row.id]: row for row in landing.validate_and_clean(source_df).collect()
    }


@pytest.mark.parametrize(
    ("reason", "texts"),
    [
        (
            None,
            [
                None,
                "{}",
                ' {"a": [1, {"b": 2}]}\n',
                '{"srp": "true", "anoCompra": "2025"}',
            ],
        ),
        (
            None,
            ['{"anoCompra": "n/d", "anoCompra": 2025}', '{"valorTotalEstimado": {}}'],
        ),
        (
            "malformed",
            ["", " ", "{", '{"a": 1', "{'a': 1}", "<html>", '{"a": NaN}', '{"a": 1,}'],
        ),
        ("malformed", ['{"a": 1} x', '{"a": 1}{}', '{"a": 1},{}']),
        ("malformed", ['{"a": 1}]', '{"a": 1}]}', "1,2"]),
        (
            "malformed",
            ['{"a": "\\q"}', '{"processo": "a\nb"}', '{"amparoLegal": "", "a": 01}'],
        ),
        (
            None,
            [
                '{"processo":"a","_end_mark":"x"}',
                '{"_mark":{},"_corrupt":"x","_values":1}',
            ],
        ),
        ("malformed", ['{"processo":"a"},{"_end_mark":false}]} junk', '1,"_end_mark"']),
        (
            "malformed",
            ['{},{"_mark":"0"}]}', '{}],"_values":[{},{}', '{}],"_values":[{}'],
        ),
        ("not_object", ["[]", "[{}]", "504", '"{}"', '""', "true", "null"]),
        ("bad_type", ['{"anoCompra": 2025.5}', '{"modalidadeId": 2147483648}']),
        ("bad_type", ['{"anoCompra": ""}', '{"modalidadeId": "outra"}']),
        (
            "bad_type",
            ['{"srp": 1}', '{"srp": "talvez"}', '{"srp": [], "amparoLegal": []}'],
        ),
    ],
)
def test_payload_rejection_reasons(reason, texts):
    reasons = {text: row.reason for text, row in screen_payloads(texts).items()}
    assert reasons == dict.fromkeys(texts, reason)


def test_non_object_parent_nulls_only_its_nested_fields():
    parents = [None, "", [], 5, [{"cnpj": "1"}], '{"cnpj": "1"}', {}]
    texts = [
        json.dumps({"orgaoEntidade": p, "amparoLegal": {"nome": "Lei"}})
        for p in parents
    ]
    for row in screen_payloads(texts).values():
        assert (row.reason, row.orgao_cnpj, row.amparo_legal_nome) == (
            None,
            None,
            "Lei",
        )


def test_duplicate_json_keys_use_last_value():
    cases = {
        '{"nome": "b"}': "b",
        '{"nome": "b", "nome": "c"}': "c",
        "{}": None,
        "5": None,
    }
    texts = {
        f'{{"amparoLegal": {{"nome": "a"}}, "amparoLegal": {last}}}': last
        for last in cases
    }
    assert {
        texts[t]: row.amparo_legal_nome
        for t, row in screen_payloads(list(texts)).items()
    } == cases


def test_to_landing_applies_per_column_cleaning():
    payload = {
        "objetoCompra": "\t São \n",
        "processo": " São ",
        "numeroCompra": 12345678901234567890,
        "valorTotalEstimado": "1e3",
        "valorTotalHomologado": "sigiloso",
        "dataPublicacaoPncp": "2026-03-01T10:00:00-03:00",
        "dataAberturaProposta": "sem data",
    }
    df = landing.to_landing(
        source(collected(2**40, **payload) | {"uf": " sp\t", "objeto": " "})
    )
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.LANDING]
    assert {
        name: value for name, value in df.first().asDict().items() if value is not None
    } == {
        "id": 2**40,
        "uf": "SP",
        "objeto": "",
        "objeto_compra": "Sa\u0303o",
        "processo": " São ",
        "numero_compra": "12345678901234567890",
        "valor_total_estimado": 1000.0,
        "valor_total_homologado": 0.0,
        "data_publicacao_pncp": ts("2026-03-01T10:00"),
    }


def test_struct_and_json_string_payloads_produce_same_rows():
    documents = [
        {
            "valorTotalEstimado": 0.1 + 0.2,
            "anoCompra": 2025,
            "amparoLegal": {"nome": " É"},
        },
        {
            "valorTotalEstimado": float("nan"),
            "valorTotalHomologado": float("inf"),
            "srp": True,
        },
        None,
    ]
    rows = [{"id": i, "dados_json": document} for i, document in enumerate(documents)]
    nested_df = create_df(schemas.NESTED_SOURCE, rows)
    json_df = nested_df.withColumn("dados_json", F.to_json("dados_json"))
    assert values(landing.to_landing(nested_df)) == values(landing.to_landing(json_df))
    assert values(landing.to_landing(nested_df), "valor_total_estimado") == [
        0.0,
        0.0,
        0.1 + 0.2,
    ]


def create_string_df(*rows: dict):
    columns = sorted([*schemas.LANDING.names, "nota"])
    return create_df(schemas.struct(**dict.fromkeys(columns, schemas.TEXT)), list(rows))


def test_conform_casts_values_and_reports_invalid_column():
    conformed_df = conform_to_schema(
        create_string_df(
            {
                "id": " 7 ",
                "srp": "TRUE",
                "valor_total_estimado": " ",
                "uf": " sp ",
                "nota": "a",
            },
            {"id": "\t7", "nota": "b"},
            {"valor_total_estimado": "1,5", "nota": "c"},
        )
    )
    accepted_df = landing.accepted_rows(conformed_df)
    assert accepted_df.columns == [*schemas.LANDING.names, "nota"]
    assert values(accepted_df, "id", "srp", "valor_total_estimado", "uf") == [
        (7, True, None, " sp ")
    ]
    assert values(landing.rejected(conformed_df), "nota", "id", "reason") == [
        ("b", "\t7", "id is not a valid bigint"),
        ("c", None, "valor_total_estimado is not a valid double"),
    ]


def test_conform_raises_on_missing_column():
    with pytest.raises(ValueError, match="missing: uf"):
        conform_to_schema(create_string_df({}).drop("uf"))


def test_conform_raises_on_reserved_column_name():
    with pytest.raises(ValueError, match="reserved: Reason"):
        conform_to_schema(create_string_df({}).withColumnRenamed("nota", "Reason"))
