WITH spend AS (
    SELECT uf, orgao_cnpj, count(*) AS notices, sum(valor_total_estimado::DECIMAL(28, 4)) AS total
    FROM {{jobs/staging_view}}
    WHERE orgao_cnpj IS NOT NULL AND valor_total_estimado > 0
    GROUP BY ALL
)
SELECT uf, row_number() OVER (PARTITION BY uf ORDER BY total DESC, orgao_cnpj) AS position,
    orgao_cnpj, notices, total::DOUBLE AS estimate_total,
    total / nullif(sum(total) OVER (PARTITION BY uf), 0) * 100 AS pct_of_state
FROM spend
QUALIFY position <= 10
