WITH spend AS (
    SELECT orgao_cnpj, sum(valor_total_estimado::DECIMAL(28, 4)) AS total
    FROM raw_licitacoes
    WHERE orgao_cnpj IS NOT NULL AND valor_total_estimado > 0
    GROUP BY ALL
)
SELECT orgao_cnpj, row_number() OVER ranking AS position, total::DOUBLE AS estimate_total,
    total / nullif(sum(total) OVER (), 0) * 100 AS pct_of_total,
    sum(total) OVER ranking / nullif(sum(total) OVER (), 0) * 100 AS cumulative_pct
FROM spend
WINDOW ranking AS (ORDER BY total DESC, orgao_cnpj)
