SELECT uf, uf_nome, regiao, total_licitacoes, total_ativas, pct_ativas FROM {{jobs/state_mart}}
