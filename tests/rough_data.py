"""Copy a dataset in full and add synthetic edge-case, duplicate and skewed rows."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns of each table. The first one identifies distinct rows.
TABLE_KEYS = {
    "raw_licitacoes": [],
    "pncp_dados_brutos": ["id"],
    "pncp_dados_aninhados": ["id"],
    "pncp_entregas": ["entrega_id", "lote"],
    "licitacoes_texto": ["linha"],
    "termos_monitorados": ["termo_id", "perfil_id"],
    "perguntas_negocio": ["pergunta_id"],
}

# Boundary values for the landing table's columns, by type.
EDGE_VALUES = {
    str: ["", " ", "\t", "\u00a0", "\uffee", "\U0001f600"],
    float: [-0.0, -0.005, 0.0001, 99_999.9999, 100_000.0],
    int: [-(2**31), 0, 2**31 - 1],
    datetime: [
        datetime(1969, 12, 31, 23, 30),
        datetime(2026, 3, 1),
        datetime(2026, 3, 8, 2, 30),
    ],
}


def write_edge_case_copy(data_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for table_name, keys in TABLE_KEYS.items():
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        extra_rows = [dict(row) for row in rng.sample(rows, min(300, len(rows) // 4))]
        for row_index, row in enumerate(extra_rows):
            _inject_skew(table_name, row, row_index)
            if table_name == "raw_licitacoes":
                edge_case_cols = [
                    c
                    for c in row
                    if type(row[c]) in EDGE_VALUES and rng.random() < 0.05
                ]
                row.update(
                    {c: rng.choice(EDGE_VALUES[type(row[c])]) for c in edge_case_cols}
                )
            row.update({c: None for c in row if c not in keys and rng.random() < 0.1})
            if keys:
                row[keys[0]] = 2**40 + row_index
        if table_name in ("raw_licitacoes", "pncp_entregas"):
            extra_rows += rng.sample(rows, 50) + [rows[-1]] * 30
        rows += extra_rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )


def _inject_skew(table_name: str, row: dict, row_index: int) -> None:
    """Create hot keys by giving many added rows the same id, or the same agency and case number."""
    if table_name == "pncp_entregas" and row_index % 2:
        row["id"] = 2
    if table_name == "raw_licitacoes" and row_index % 3 == 0:
        row["id"] = 4
    if table_name == "raw_licitacoes" and row_index % 2 == 0:
        row.update(
            orgao_cnpj="00000000000000",
            processo="1/2025",
            situacao_compra_nome="Anulada",
        )
        if published_at := row["data_publicacao_pncp"]:
            monday = published_at - timedelta(days=published_at.weekday())
            row["data_publicacao_pncp"] = monday.replace(hour=9, minute=0, second=0)
