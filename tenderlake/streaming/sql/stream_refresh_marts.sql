-- The mart's statement counts from 2026-03-01, so deadlines move back by the 14 days since.
WITH landed AS (
    SELECT * FROM raw_licitacoes
    UNION ALL
    SELECT * FROM {{streaming/stream_incremental_load}} ANTI JOIN raw_licitacoes USING (id)
),
shifted AS (SELECT * REPLACE (data_encerramento - INTERVAL 14 DAY AS data_encerramento) FROM landed)
SELECT * FROM (WITH raw_licitacoes AS (FROM shifted) FROM {{jobs/state_mart}})
