WITH dated AS (
    SELECT orgao_cnpj, date_trunc('month', data_publicacao_pncp)::DATE AS month,
        min(month) OVER (PARTITION BY orgao_cnpj) AS cohort_month
    FROM raw_licitacoes
    WHERE orgao_cnpj IS NOT NULL AND data_publicacao_pncp IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT orgao_cnpj) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT orgao_cnpj) AS active_agencies, cohort_size,
    active_agencies / cohort_size * 100 AS active_pct
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
