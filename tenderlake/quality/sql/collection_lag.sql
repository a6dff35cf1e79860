WITH lags AS (
    SELECT uf, date_trunc('month', data_coleta)::DATE AS month,
        data_coleta::DATE - data_publicacao_pncp::DATE AS days
    FROM {{jobs/staging_view}}
)
SELECT uf, month, count(*) AS notices, count(*) FILTER (days > 1) AS late_notices,
    avg(days) AS mean_lag_days, max(days) AS max_lag_days
FROM lags
WHERE days IS NOT NULL
GROUP BY ALL
