WITH source AS (SELECT * FROM pncp_entregas),
judged AS (
    SELECT lote, id, count(reason) OVER (PARTITION BY lote) AS bad_rows FROM {{plans/judged_rows}}
),
placed AS (SELECT *, min(lote) FILTER (bad_rows = 0) OVER (PARTITION BY id) AS home FROM judged)
SELECT lote, if(bad_rows > 0, 'stopped', 'loaded') AS status, bad_rows,
    count(id) FILTER (lote = home) AS inserted,
    sum(inserted) OVER (ORDER BY lote)::BIGINT AS table_rows
FROM placed
GROUP BY lote, bad_rows
