WITH unknown (column_name, value, orgao_cnpj) AS (
    SELECT 'orgao_esfera', orgao_esfera, orgao_cnpj FROM raw_licitacoes
    WHERE orgao_esfera NOT IN ('E', 'F', 'M')
    UNION ALL
    SELECT 'orgao_poder', orgao_poder, orgao_cnpj FROM raw_licitacoes
    WHERE orgao_poder NOT IN ('E', 'L', 'J')
    UNION ALL
    SELECT 'uf', uf, orgao_cnpj FROM {{jobs/enriched_view}}
    WHERE uf IS NOT NULL AND regiao = 'Não informado'
)
SELECT column_name, value, count(*) AS occurrences, count(DISTINCT orgao_cnpj) AS agencies
FROM unknown
GROUP BY ALL
