SELECT id, modalidade_id, orgao_cnpj, valor_total_estimado,
    quantile_disc(valor_total_estimado, 0.5) OVER method AS method_median,
    valor_total_estimado / method_median AS times_median,
    valor_total_estimado / sum(valor_total_estimado) OVER method * 100 AS pct_of_method
FROM raw_licitacoes
WHERE valor_total_estimado > 0
WINDOW method AS (PARTITION BY modalidade_id)
QUALIFY valor_total_estimado > 100 * method_median
