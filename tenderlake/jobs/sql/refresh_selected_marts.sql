-- If no check fails all rows are sound, so the marts are those of the sound rows either way.
WITH sound AS {{jobs/sound_rows}},
stored AS (WITH raw_licitacoes AS (FROM sound) FROM {{jobs/publish_marts}}),
runs AS (SELECT unnest([1, 2, 3]) AS run, model AS mart, row_count, notices FROM stored),
outcomes AS (
    SELECT *,
        if(run < 3, 0, (SELECT count(*) FROM {{quality/check_suite}} WHERE NOT passed)) AS failed,
        run IN (1, if(mart = 'mart_por_modalidade', 3, 2)) AS selected
    FROM runs
),
dated AS (
    SELECT *, max(DATE '2026-03-01' + 7 * (run - 1)) FILTER (selected AND failed = 0)
        OVER (PARTITION BY mart ORDER BY run) AS as_of
    FROM outcomes
)
SELECT run, mart, failed AS failed_checks,
    CASE WHEN NOT selected THEN 'unselected' WHEN failed = 0 THEN 'rebuilt' ELSE 'blocked' END
        AS status,
    as_of, row_count, notices,
    (SELECT count(*) FROM sound WHERE data_encerramento >= as_of) AS active_notices
FROM dated
