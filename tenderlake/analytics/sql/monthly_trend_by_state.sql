WITH dated AS (
    SELECT uf, date_trunc('month', data_publicacao_pncp)::DATE AS month, valor_total_estimado
    FROM {{jobs/staging_view}}
    WHERE data_publicacao_pncp IS NOT NULL
),
calendar AS (
    SELECT uf, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY uf
),
months AS (
    SELECT calendar.*, count(dated.month) AS notices,
        coalesce(sum(valor_total_estimado), 0) AS estimate_total
    FROM calendar
    LEFT JOIN dated ON dated.uf IS NOT DISTINCT FROM calendar.uf AND dated.month = calendar.month
    GROUP BY ALL
)
SELECT *,
    (notices - lag(notices, 1) OVER state) / nullif(lag(notices, 1) OVER state, 0) * 100
        AS pct_change_month,
    (notices - lag(notices, 12) OVER state) / nullif(lag(notices, 12) OVER state, 0) * 100
        AS pct_change_year,
    sum(estimate_total) OVER (PARTITION BY uf, year(month) ORDER BY month) AS estimate_year_to_date
FROM months
WINDOW state AS (PARTITION BY uf ORDER BY month)
