WITH source AS (
    SELECT * REPLACE (to_json(dados_json)::VARCHAR AS dados_json), NULL AS entrega_id, NULL AS lote
    FROM pncp_dados_aninhados
)
SELECT * EXCLUDE (entrega_id, lote) FROM {{plans/cleaned_rows}}
