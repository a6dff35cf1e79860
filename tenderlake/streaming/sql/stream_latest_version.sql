SELECT DISTINCT ON (id) * EXCLUDE (lote) FROM {{plans/delivered_rows}}
WHERE id IS NOT NULL
ORDER BY data_coleta DESC NULLS LAST, entrega_id DESC
