WITH source AS (SELECT * FROM pncp_dados_brutos)
SELECT id, data_coleta, reason, dados_json FROM {{plans/judged_rows}} WHERE reason IS NOT NULL
