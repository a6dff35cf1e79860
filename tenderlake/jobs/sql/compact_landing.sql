SELECT * FROM raw_licitacoes
UNION ALL
SELECT * FROM {{streaming/stream_incremental_load}} ANTI JOIN raw_licitacoes USING (id)
