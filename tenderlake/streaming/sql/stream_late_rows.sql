WITH judged AS (
    SELECT data_coleta::DATE AS day, data_coleta + INTERVAL 72 HOUR < (
        SELECT max(data_coleta) FROM pncp_entregas AS earlier WHERE earlier.lote < message.lote
    ) AS is_late
    FROM pncp_entregas AS message
    WHERE data_coleta IS NOT NULL
)
SELECT day, count(*) FILTER (is_late IS NOT TRUE) AS on_time_rows,
    count(*) FILTER (is_late) AS late_rows
FROM judged
GROUP BY day
