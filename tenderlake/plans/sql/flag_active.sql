SELECT licitacao_id, data_encerramento, is_ativa FROM {{jobs/enriched_view}}
