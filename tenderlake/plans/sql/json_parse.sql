WITH source AS (SELECT * FROM pncp_dados_brutos)
SELECT id, dados_json IS NOT NULL AS has_payload, nullif(reason, 'bad_type') AS fault
FROM {{plans/judged_rows}}
