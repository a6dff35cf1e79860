SELECT date_trunc('hour', data_coleta) AS hour_start,
    upper(regexp_replace(uf, '^[\pZ\s\v\x{85}]+|[\pZ\s\v\x{85}]+$', '', 'g')) AS uf,
    count(DISTINCT entrega_id) AS messages, max(data_coleta) AS last_collected
FROM pncp_entregas
WHERE data_coleta IS NOT NULL
GROUP BY 1, 2
