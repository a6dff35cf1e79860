SELECT modalidade_id, modalidade_nome, total_ativas, total_alto_valor FROM {{jobs/method_mart}}
