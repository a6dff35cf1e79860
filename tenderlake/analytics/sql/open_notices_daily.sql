WITH enriched AS {{jobs/enriched_view}},
calendar AS (
    SELECT regiao,
        unnest(generate_series(DATE '2024-03-01', DATE '2026-03-01', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT regiao FROM enriched)
)
SELECT calendar.*, count(enriched.regiao) AS open_notices,
    coalesce(sum(valor_total_estimado::DECIMAL(28, 4)), 0)::DOUBLE AS open_estimate
FROM calendar LEFT JOIN enriched
    ON enriched.regiao = calendar.regiao
    AND day BETWEEN data_publicacao_pncp::DATE AND data_encerramento::DATE
GROUP BY ALL
