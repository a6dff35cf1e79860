SELECT modalidade_id, modalidade_nome, total_licitacoes, valor_total
FROM {{jobs/method_mart}}
ORDER BY valor_total DESC, modalidade_id NULLS FIRST, modalidade_nome NULLS FIRST
LIMIT 1
