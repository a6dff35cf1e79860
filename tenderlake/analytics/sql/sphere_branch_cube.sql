SELECT orgao_esfera, orgao_poder, is_srp, count(*) AS notices,
    count(*) FILTER (is_alto_valor) AS high_value_notices,
    sum(valor_total_estimado) AS estimate_total, avg(valor_total_estimado) AS estimate_mean,
    count(DISTINCT orgao_cnpj) AS agencies
FROM {{jobs/enriched_view}}
GROUP BY CUBE (orgao_esfera, orgao_poder, is_srp)
HAVING notices > 0
