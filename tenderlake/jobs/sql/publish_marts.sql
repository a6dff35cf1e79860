WITH sizes (model, row_count) AS (
    SELECT 'mart_por_uf', count(*) FROM {{jobs/state_mart}}
    UNION ALL
    SELECT 'mart_por_modalidade', count(*) FROM {{jobs/method_mart}}
    UNION ALL
    SELECT 'mart_por_orgao', count(*) FROM {{jobs/agency_mart}}
)
SELECT model, 'table' AS materialization, row_count,
    (SELECT count(*) FROM raw_licitacoes) AS notices,
    (SELECT count(*) FROM raw_licitacoes WHERE data_encerramento >= '2026-03-01') AS active_notices
FROM sizes
