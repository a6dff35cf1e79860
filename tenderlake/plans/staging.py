"""The staging layer: one cleaned row per landing row, with no business rules applied."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import rules, schemas
from tenderlake.functions import dates, labels, text

# Output columns, in order.
STAGED_COLUMNS = (
    "licitacao_id",
    "numero_controle_pncp",
    "identificador_certame",
    "uf",
    "uf_nome",
    "municipio",
    "orgao_cnpj",
    "orgao_razao_social",
    "orgao_esfera",
    "orgao_poder",
    "modalidade_id",
    "modalidade_nome",
    "situacao_compra_nome",
    "objeto",
    "objeto_compra",
    "valor_total_estimado",
    "valor_total_homologado",
    "is_srp",
    "modo_disputa_nome",
    "processo",
    "numero_compra",
    "ano_compra",
    "amparo_legal_nome",
    "link_sistema_origem",
    "data_publicacao_pncp",
    "data_abertura_proposta",
    "data_encerramento",
    "data_coleta",
    "ano_publicacao",
    "mes_publicacao",
    "ano_encerramento",
    "mes_encerramento",
)

UPPERCASE_COLUMNS = ("uf", "orgao_razao_social")
TRIM_COLUMNS = ("objeto", "objeto_compra", "amparo_legal_nome")
CODE_MAPPINGS = {"orgao_esfera": rules.SPHERES, "orgao_poder": rules.BRANCHES}
DEFAULTS = {"valor_total_estimado": 0.0, "valor_total_homologado": 0.0, "srp": False}
COLUMN_RENAMES = {"id": "licitacao_id", "srp": "is_srp"}
DATE_PARTS = {"publicacao": "data_publicacao_pncp", "encerramento": "data_encerramento"}
TIMESTAMP_COLUMNS = [
    field.name for field in schemas.LANDING if field.dataType == schemas.TIMESTAMP
]


def stage(landing_df: DataFrame) -> DataFrame:
    """Rename, trim and decode the landing columns, fill nulls, and add year and month columns.

    Columns outside the landing schema, such as a delivery number, are appended unchanged.
    """
    extra_columns = [
        name for name in landing_df.columns if name not in schemas.LANDING.names
    ]
    staged_df = landing_df.withColumns(_cleaning_expressions()).withColumnsRenamed(
        COLUMN_RENAMES
    )
    return staged_df.select(*STAGED_COLUMNS, *extra_columns)


@cache
def _cleaning_expressions() -> dict[str, Column]:
    return {
        **{c: text.upper_trim(F.col(c)) for c in UPPERCASE_COLUMNS},
        **{c: text.trim(F.col(c)) for c in TRIM_COLUMNS},
        **{
            c: labels.decode(F.col(c), codes, rules.NOT_STATED)
            for c, codes in CODE_MAPPINGS.items()
        },
        **{c: F.coalesce(c, F.lit(default)) for c, default in DEFAULTS.items()},
        **{c: F.col(c).cast(schemas.TIMESTAMP) for c in TIMESTAMP_COLUMNS},
        **{f"ano_{event}": dates.year_of(F.col(c)) for event, c in DATE_PARTS.items()},
        **{f"mes_{event}": dates.month_of(F.col(c)) for event, c in DATE_PARTS.items()},
    }
