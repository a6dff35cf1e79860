SELECT CASE grouping(regiao, uf, municipio)
        WHEN 0 THEN 'town' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total'
    END AS level,
    regiao, uf, municipio, count(*) AS notices, count(*) FILTER (is_ativa) AS active_notices,
    sum(valor_total_estimado) AS estimate_total, count(DISTINCT orgao_cnpj) AS agencies
FROM {{jobs/enriched_view}}
GROUP BY ROLLUP (regiao, uf, municipio)
HAVING notices > 0
