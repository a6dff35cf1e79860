SELECT licitacao_id, regiao, uf, orgao_razao_social, modalidade_nome, objeto, valor_total_estimado,
    faixa_valor, data_encerramento, dias_para_encerramento, link_sistema_origem
FROM {{jobs/enriched_view}}
WHERE is_alto_valor AND dias_para_encerramento <= 7
