SELECT licitacao_id, data_encerramento, dias_para_encerramento FROM {{jobs/enriched_view}}
