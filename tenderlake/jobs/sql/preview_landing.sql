SELECT id, uf, orgao_razao_social, modalidade_nome, valor_total_estimado, data_encerramento
FROM raw_licitacoes
ORDER BY ALL NULLS LAST
LIMIT 5
