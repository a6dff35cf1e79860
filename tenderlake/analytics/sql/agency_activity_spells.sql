WITH gaps AS (
    SELECT orgao_cnpj, data_publicacao_pncp AS published,
        published::DATE - lag(published::DATE) OVER (PARTITION BY orgao_cnpj ORDER BY published)
            AS gap
    FROM raw_licitacoes
    WHERE orgao_cnpj IS NOT NULL AND data_publicacao_pncp IS NOT NULL
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (gap > 30) OVER (PARTITION BY orgao_cnpj ORDER BY published) AS spell
    FROM gaps
)
SELECT orgao_cnpj, spell, min(published) AS first_publication, max(published) AS last_publication,
    count(*) AS notices, max(gap) FILTER (gap > 30) AS silent_days_before
FROM numbered
GROUP BY ALL
