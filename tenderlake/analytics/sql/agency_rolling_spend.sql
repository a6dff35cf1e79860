WITH dated AS (
    SELECT *, data_publicacao_pncp::DATE AS day FROM {{jobs/staging_view}}
    WHERE orgao_cnpj IS NOT NULL AND data_publicacao_pncp IS NOT NULL
),
days AS (SELECT orgao_cnpj, day, count(*) AS notices FROM dated GROUP BY ALL)
SELECT days.*, count(*) AS notices_30d,
    sum(valor_total_estimado::DECIMAL(28, 4))::DOUBLE AS estimate_30d,
    count(DISTINCT modalidade_id) AS methods_30d
FROM days JOIN dated
    ON dated.orgao_cnpj = days.orgao_cnpj AND dated.day BETWEEN days.day - 29 AND days.day
GROUP BY ALL
