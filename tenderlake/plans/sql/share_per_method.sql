SELECT modalidade_id, modalidade_nome, total_licitacoes, pct_do_total FROM {{jobs/method_mart}}
