WITH staged AS (SELECT * FROM {{jobs/staging_view}} WHERE orgao_cnpj IS NOT NULL),
commonest AS (
    SELECT orgao_cnpj, orgao_razao_social AS name
    FROM staged
    WHERE orgao_razao_social <> ''
    GROUP BY orgao_cnpj, name
    QUALIFY row_number() OVER (PARTITION BY orgao_cnpj ORDER BY count(*) DESC, name) = 1
)
SELECT orgao_cnpj, any_value(name) AS orgao_razao_social,
    count(DISTINCT nullif(staged.orgao_razao_social, '')) AS name_variants,
    count(DISTINCT municipio) AS towns, count(*) AS notices,
    sum(valor_total_estimado) AS estimate_total
FROM staged LEFT JOIN commonest USING (orgao_cnpj)
GROUP BY orgao_cnpj
