SELECT numero_controle_pncp, count(*) AS occurrences, count(DISTINCT id) AS distinct_ids,
    min(id) AS lowest_id, min(data_coleta) AS first_collected, max(data_coleta) AS last_collected
FROM raw_licitacoes
WHERE numero_controle_pncp IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
