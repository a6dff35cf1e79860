-- If no check fails all rows are sound, so the marts are those of the sound rows either way.
WITH sound AS {{jobs/sound_rows}},
stored AS (WITH raw_licitacoes AS (FROM sound) FROM {{jobs/publish_marts}}),
runs AS (SELECT unnest([1, 2]) AS run, * FROM stored),
outcomes AS (
    SELECT *,
        if(run = 1, 0, (SELECT count(*) FROM {{quality/check_suite}} WHERE NOT passed)) AS failed
    FROM runs
)
SELECT run, model AS mart, failed AS failed_checks, failed = 0 AS published, row_count, notices
FROM outcomes
