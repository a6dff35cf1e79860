WITH source AS (SELECT * FROM pncp_entregas)
SELECT * FROM {{plans/cleaned_rows}}
