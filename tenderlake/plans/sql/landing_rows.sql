WITH source AS (SELECT *, NULL AS entrega_id, NULL AS lote FROM pncp_dados_brutos)
SELECT * EXCLUDE (entrega_id, lote) FROM {{plans/cleaned_rows}}
