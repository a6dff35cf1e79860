SELECT * EXCLUDE (entrega_id, lote) FROM {{plans/delivered_rows}} WHERE id IS NOT NULL
