WITH history AS (
    SELECT uf, date_diff('month', DATE '2024-03-01', data_publicacao_pncp::DATE) AS number
    FROM {{jobs/staging_view}}
    WHERE data_publicacao_pncp >= '2024-03-01' AND data_publicacao_pncp < '2026-03-01'
),
calendar AS (SELECT uf, unnest(range(24)) AS number FROM (SELECT DISTINCT uf FROM history)),
counts AS (
    SELECT calendar.*, count(history.number) AS notices
    FROM calendar LEFT JOIN history
        ON history.uf IS NOT DISTINCT FROM calendar.uf AND history.number = calendar.number
    GROUP BY ALL
),
lines AS (
    SELECT uf, sum(notices)::BIGINT AS history_notices, unnest([0, 1, 2]) AS ahead,
        regr_intercept(notices, number) AS intercept, regr_slope(notices, number) AS slope
    FROM counts
    GROUP BY uf
)
SELECT uf, make_date(2026, 3 + ahead, 1) AS month, history_notices,
    greatest(intercept + slope * (24 + ahead), 0) AS forecast_notices
FROM lines
