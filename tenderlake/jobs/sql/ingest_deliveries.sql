WITH source AS (SELECT * FROM pncp_entregas),
outcomes AS (
    SELECT lote, CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN id IS NULL THEN 'without_id'
        WHEN lote > min(lote) FILTER (reason IS NULL) OVER (PARTITION BY id) THEN 'already_known'
        ELSE 'inserted'
    END AS outcome
    FROM {{plans/judged_rows}}
)
SELECT lote, count(*) AS received,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'without_id') AS without_id,
    count(*) FILTER (outcome = 'already_known') AS already_known,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    sum(inserted) OVER (ORDER BY lote)::BIGINT AS table_rows
FROM outcomes
GROUP BY lote
