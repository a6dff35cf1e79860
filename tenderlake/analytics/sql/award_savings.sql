SELECT modalidade_id, regiao, count(*) AS awards,
    count(*) FILTER (valor_total_homologado > valor_total_estimado) AS over_estimate,
    sum(valor_total_estimado) AS estimate_total, sum(valor_total_homologado) AS award_total,
    award_total / estimate_total * 100 AS award_pct,
    median(valor_total_homologado / valor_total_estimado) AS median_ratio
FROM {{jobs/enriched_view}}
WHERE valor_total_estimado > 0 AND valor_total_homologado > 0
GROUP BY modalidade_id, regiao
