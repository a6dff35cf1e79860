WITH candidates AS (
    SELECT * EXCLUDE (entrega_id) FROM {{streaming/stream_latest_version}} AS offered
    WHERE NOT EXISTS (
        SELECT 1 FROM raw_licitacoes AS stored
        WHERE stored.id = offered.id
            AND stored.data_coleta > coalesce(offered.data_coleta, '-infinity')
    )
)
SELECT * FROM raw_licitacoes ANTI JOIN candidates USING (id)
UNION ALL
SELECT * FROM candidates
