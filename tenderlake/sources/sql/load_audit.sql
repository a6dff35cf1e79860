SELECT count(*) AS table_rows, count(DISTINCT id) AS distinct_ids,
    max(data_coleta) AS last_collected
FROM raw_licitacoes
