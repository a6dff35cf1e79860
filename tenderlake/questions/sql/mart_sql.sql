WITH enriched AS {{jobs/enriched_view}},
frequent AS (
    SELECT regiao, orgao_esfera, count(*) AS agency_rows,
        sum(total_licitacoes)::BIGINT AS total_licitacoes,
        sum(valor_total::DECIMAL(28, 2))::DOUBLE AS valor_total
    FROM {{jobs/agency_mart}}
    WHERE total_licitacoes >= 5
    GROUP BY ALL
)
SELECT *,
    100 * total_licitacoes / (SELECT count(*) FROM enriched WHERE regiao = frequent.regiao)
        AS pct_of_region,
    100 * total_licitacoes / (SELECT count(*) FROM enriched) AS pct_of_all
FROM frequent
