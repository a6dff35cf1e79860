"""Fuzz tests comparing payload parsing with Python's JSON parser on mutated synthetic payloads."""

import json
import random

import pytest

from tenderlake.plans.landing import flatten
from tests.rows import source, values

VALID_PAYLOADS = [
    '{"processo": "a\\"b\\\\", "amparoLegal": {"nome": "Lei", "n": [1, {"x": -2.5e3}]}, "z": null}',
    '{"amparoLegal":"","k":{"processo":"inner","t":true},"processo":"\\u00e9 1: {","v":10}',
    '{"amparoLegal": {"nome": "x"}, "processo": "1", "amparoLegal": [], "processo": "2"}',
    '[{"processo": "a"}]',
]
JSON_FRAGMENTS = [
    *'{}[]",:\\ \n\t0-.e',
    "null",
    '"processo":',
    '"nome":"y",',
    "{}",
    "],",
    "},{",
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
UNPARSEABLE = object()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[pos + rng.randint(0, 2) :]
            )
        return text

    return VALID_PAYLOADS + [mutate(rng.choice(VALID_PAYLOADS)) for _ in range(4_000)]


@pytest.fixture(scope="module")
def rows(spark, texts):
    return source(*({"id": i, "dados_json": text} for i, text in enumerate(texts)))


def read(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return UNPARSEABLE


def test_parse_errors_and_fields_match_python_json_parser(rows, texts):
    result = values(flatten(rows), "id", "fault", "processo", "amparo_legal_nome")
    for text, (_, error, case_number, legal_basis) in zip(texts, result, strict=True):
        document = read(text)
        if not isinstance(document, dict):
            assert error == (
                "malformed" if document is UNPARSEABLE else "not_object"
            ), text
            continue
        parent = document.get("amparoLegal")
        name = parent.get("nome") if isinstance(parent, dict) else None
        assert (error, case_number, legal_basis) == (
            None,
            document.get("processo"),
            name,
        ), text
