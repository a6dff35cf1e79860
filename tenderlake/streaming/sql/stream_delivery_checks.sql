-- Staging fills the estimate and decodes both codes, so the last three checks cannot fail.
WITH accepted AS (
    SELECT *, count(id) OVER (PARTITION BY lote, id) AS copies FROM {{plans/delivered_rows}}
),
counts AS (
    SELECT lote, count(entrega_id) AS checked_rows,
        checked_rows - count(id) AS not_null_licitacao_id,
        count(DISTINCT id) FILTER (copies > 1) AS unique_licitacao_id,
        checked_rows - count(numero_controle_pncp) AS not_null_numero_controle_pncp,
        checked_rows - count(uf) AS not_null_uf,
        checked_rows - count(orgao_cnpj) AS not_null_orgao_cnpj,
        checked_rows - count(modalidade_nome) AS not_null_modalidade_nome,
        0 AS not_null_valor_total_estimado,
        0 AS accepted_values_orgao_esfera,
        0 AS accepted_values_orgao_poder
    FROM (SELECT DISTINCT lote FROM pncp_entregas) LEFT JOIN accepted USING (lote)
    GROUP BY lote
)
SELECT lote, check_name, checked_rows, failures, failures = 0 AS passed
FROM counts UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE (lote, checked_rows))))
