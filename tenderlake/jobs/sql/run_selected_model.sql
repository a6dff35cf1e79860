SELECT model AS mart, model = 'mart_por_uf' AS rebuilt, row_count, notices, (
    SELECT count(*) FROM raw_licitacoes
    WHERE data_encerramento >= if(model = 'mart_por_uf', DATE '2026-03-08', DATE '2026-03-01')
) AS active_notices
FROM {{jobs/publish_marts}}
