WITH regions (name, states) AS (
    VALUES ('Norte', 'AC AM AP PA RO RR TO'), ('Nordeste', 'AL BA CE MA PB PE PI RN SE'),
        ('Centro-Oeste', 'DF GO MS MT'), ('Sudeste', 'ES MG RJ SP'), ('Sul', 'PR RS SC')
),
bands (name, lowest) AS (
    VALUES ('Até R$ 10k', '-inf'::DOUBLE), ('R$ 10k – R$ 50k', 10000), ('R$ 50k – R$ 100k', 50000),
        ('R$ 100k – R$ 500k', 100000), ('R$ 500k – R$ 1M', 500000), ('Acima de R$ 1M', 1000000)
)
SELECT staged.*,
    if(valor_total_estimado = 0, 'Não informado', bands.name) AS faixa_valor,
    (data_encerramento >= DATE '2026-03-01') IS TRUE AS is_ativa,
    valor_total_estimado >= 100000 AS is_alto_valor,
    if(is_ativa, data_encerramento::DATE - DATE '2026-03-01', NULL) AS dias_para_encerramento,
    DATE '2026-03-01' - data_publicacao_pncp::DATE AS dias_desde_publicacao,
    coalesce(regions.name, 'Não informado') AS regiao
FROM {{jobs/staging_view}} AS staged
ASOF JOIN bands ON valor_total_estimado >= bands.lowest
LEFT JOIN regions ON list_contains(string_split(regions.states, ' '), uf)
