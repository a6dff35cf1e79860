SELECT 'st_licitacoes' AS model, 'view' AS materialization, count(*) AS row_count,
    count(*) AS notices, NULL::BIGINT AS active_notices
FROM {{jobs/staging_view}}
UNION ALL
SELECT 'int_licitacoes_enriquecidas', 'view', count(*), count(*), count(*) FILTER (is_ativa)
FROM {{jobs/enriched_view}}
