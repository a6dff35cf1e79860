WITH bands AS (
    SELECT modalidade_id, unnest([
        'Não informado', 'Até R$ 10k', 'R$ 10k – R$ 50k', 'R$ 50k – R$ 100k',
        'R$ 100k – R$ 500k', 'R$ 500k – R$ 1M', 'Acima de R$ 1M'
    ]) AS faixa_valor, unnest(range(1, 8))::INTEGER AS band_order
    FROM (SELECT DISTINCT modalidade_id FROM raw_licitacoes)
),
totals AS (
    SELECT bands.*, count(notice.faixa_valor) AS notices,
        coalesce(sum(valor_total_estimado), 0) AS estimate_total
    FROM bands LEFT JOIN {{jobs/enriched_view}} AS notice
        ON notice.modalidade_id IS NOT DISTINCT FROM bands.modalidade_id
        AND notice.faixa_valor = bands.faixa_valor
    GROUP BY ALL
)
SELECT *, notices / sum(notices) OVER (PARTITION BY modalidade_id) * 100 AS pct_of_method
FROM totals
