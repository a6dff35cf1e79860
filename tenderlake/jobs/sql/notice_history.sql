WITH collections AS (
    SELECT DISTINCT ON (id, data_coleta) id, data_coleta, struct_pack(
        situacao_compra_nome, valor_total_estimado, valor_total_homologado, data_encerramento
    ) AS state
    FROM {{plans/delivered_rows}}
    WHERE id IS NOT NULL AND data_coleta IS NOT NULL
    ORDER BY entrega_id DESC
),
changes AS (
    SELECT * FROM collections
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY data_coleta)
)
SELECT id, row_number() OVER timeline AS version, state.*, data_coleta AS valid_from,
    lead(data_coleta) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY data_coleta)
