SELECT later.uf, later.uf_nome, later.regiao,
    if(earlier.regiao IS NULL, 'added', 'changed') AS change,
    later.total_licitacoes - coalesce(earlier.total_licitacoes, 0) AS notices,
    later.total_ativas - coalesce(earlier.total_ativas, 0) AS active_notices,
    round(later.valor_total - coalesce(earlier.valor_total, 0), 2) AS estimate_total
FROM {{jobs/daily_refresh}} AS later
LEFT JOIN {{jobs/state_mart}} AS earlier
    ON later.uf IS NOT DISTINCT FROM earlier.uf
    AND later.uf_nome IS NOT DISTINCT FROM earlier.uf_nome
WHERE notices > 0
