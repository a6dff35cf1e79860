WITH landed AS {{jobs/ingest_full}}
SELECT * FROM (WITH raw_licitacoes AS (FROM landed) FROM {{jobs/agency_mart}})
