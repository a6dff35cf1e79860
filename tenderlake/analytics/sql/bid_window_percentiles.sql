WITH windows AS (
    SELECT modalidade_id, year(data_abertura_proposta) AS opening_year,
        data_encerramento::DATE - data_abertura_proposta::DATE AS days
    FROM raw_licitacoes
    WHERE data_encerramento >= data_abertura_proposta
)
SELECT modalidade_id, opening_year, count(*) AS notices, quantile_disc(days, 0.1) AS p10_days,
    quantile_disc(days, 0.5) AS p50_days, quantile_disc(days, 0.9) AS p90_days,
    max(days) AS max_days
FROM windows
GROUP BY ALL
