"""Schema definitions for the source, delivery and landing tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
AMOUNT = DoubleType()
FLAG = BooleanType()
TIMESTAMP = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# (name, data type, payload field path) for each landing column. A column without
# a path is copied from the source column of the same name.
LANDING_COLUMNS = (
    ("id", LONG, None),
    ("numero_controle_pncp", TEXT, "numeroControlePNCP"),
    ("identificador_certame", TEXT, None),
    ("ano_compra", INTEGER, "anoCompra"),
    ("uf", TEXT, None),
    ("uf_nome", TEXT, "unidadeOrgao.ufNome"),
    ("municipio", TEXT, "unidadeOrgao.municipioNome"),
    ("orgao_cnpj", TEXT, "orgaoEntidade.cnpj"),
    ("orgao_razao_social", TEXT, "orgaoEntidade.razaoSocial"),
    ("orgao_esfera", TEXT, "orgaoEntidade.esferaId"),
    ("orgao_poder", TEXT, "orgaoEntidade.poderId"),
    ("modalidade_id", INTEGER, "modalidadeId"),
    ("modalidade_nome", TEXT, "modalidadeNome"),
    ("situacao_compra_nome", TEXT, "situacaoCompraNome"),
    ("objeto", TEXT, None),
    ("objeto_compra", TEXT, "objetoCompra"),
    ("valor_total_estimado", AMOUNT, "valorTotalEstimado"),
    ("valor_total_homologado", AMOUNT, "valorTotalHomologado"),
    ("srp", FLAG, "srp"),
    ("modo_disputa_nome", TEXT, "modoDisputaNome"),
    ("processo", TEXT, "processo"),
    ("numero_compra", TEXT, "numeroCompra"),
    ("amparo_legal_nome", TEXT, "amparoLegal.nome"),
    ("data_publicacao_pncp", TIMESTAMP, "dataPublicacaoPncp"),
    ("data_abertura_proposta", TIMESTAMP, "dataAberturaProposta"),
    ("data_encerramento", TIMESTAMP, "dataEncerramentoProposta"),
    ("data_coleta", TIMESTAMP, None),
    ("link_sistema_origem", TEXT, "linkSistemaOrigem"),
)

LANDING = struct(**{name: dtype for name, dtype, _ in LANDING_COLUMNS})
LEAF_PATHS = {name: path for name, _, path in LANDING_COLUMNS if path}
FREE_TEXT_COLUMNS = ("objeto", "objeto_compra", "orgao_razao_social", "municipio")


def leaf_columns_of_type(*dtypes: DataType) -> list[str]:
    """Return the names of payload-derived landing columns with any of the given types."""
    return [name for name in LEAF_PATHS if LANDING[name].dataType in dtypes]


def _build_payload_schema(*preserved_types: DataType) -> StructType:
    """Build the nested payload schema, using strings for types not in ``preserved_types``."""
    payload = StructType()
    for name, path in LEAF_PATHS.items():
        dtype = LANDING[name].dataType
        parent, _, leaf = path.rpartition(".")
        if parent and parent not in payload.names:
            payload.add(parent, StructType())
        parent_struct = payload[parent].dataType if parent else payload
        parent_struct.add(leaf, dtype if dtype in preserved_types else TEXT)
    return payload


def _build_source_schema(payload_type: DataType) -> StructType:
    return struct(
        id=LONG,
        data_coleta=TIMESTAMP,
        identificador_certame=TEXT,
        uf=TEXT,
        objeto=TEXT,
        dados_json=payload_type,
    )


PAYLOAD = _build_payload_schema()
SOURCE = _build_source_schema(TEXT)
NESTED_SOURCE = _build_source_schema(_build_payload_schema(INTEGER, AMOUNT, FLAG))
DELIVERY = StructType([*struct(entrega_id=LONG, lote=INTEGER), *SOURCE])
QUARANTINE = StructType([*DELIVERY, *struct(reason=TEXT, fingerprint=TEXT)])
WATCHED_TERMS = struct(termo_id=LONG, perfil_id=LONG, termo=TEXT, uf=TEXT)
