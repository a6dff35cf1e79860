WITH landed AS {{jobs/ingest_incremental}}
SELECT * FROM (WITH raw_licitacoes AS (FROM landed) FROM {{jobs/state_mart}})
