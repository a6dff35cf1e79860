WITH messages AS (
    SELECT DISTINCT entrega_id, lote, id, data_coleta, situacao_compra_nome AS new_status
    FROM {{plans/delivered_rows}}
    WHERE id IS NOT NULL AND data_coleta IS NOT NULL AND situacao_compra_nome IS NOT NULL
),
fresh AS (
    SELECT * FROM messages
    QUALIFY data_coleta > coalesce(max(data_coleta) OVER (
        PARTITION BY id ORDER BY lote, entrega_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT entrega_id, lote, id, data_coleta,
    lag(new_status) OVER (PARTITION BY id ORDER BY data_coleta) AS old_status, new_status
FROM fresh
QUALIFY old_status <> new_status
