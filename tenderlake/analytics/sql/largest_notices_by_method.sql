SELECT modalidade_id, year(data_publicacao_pncp) AS ano_publicacao,
    rank() OVER (PARTITION BY modalidade_id, ano_publicacao ORDER BY valor_total_estimado DESC)
        AS value_rank,
    id, orgao_cnpj, objeto, valor_total_estimado
FROM raw_licitacoes
WHERE valor_total_estimado > 0
QUALIFY value_rank <= 10
