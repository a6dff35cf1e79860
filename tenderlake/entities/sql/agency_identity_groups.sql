WITH links AS (
    SELECT DISTINCT orgao_cnpj AS member, [uf, municipio, orgao_razao_social] AS link
    FROM {{entities/signatures}}
    WHERE orgao_cnpj <> ''
),
agencies AS (
    SELECT orgao_cnpj, count(*) AS notices FROM raw_licitacoes WHERE orgao_cnpj <> '' GROUP BY ALL
)
SELECT orgao_cnpj, coalesce(root, orgao_cnpj) AS group_cnpj,
    count(*) OVER (PARTITION BY group_cnpj) AS group_size,
    sum(notices) OVER (PARTITION BY group_cnpj)::BIGINT AS group_notices
FROM agencies LEFT JOIN {{entities/group_roots}} ON member = orgao_cnpj
