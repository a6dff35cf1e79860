SELECT uf, uf_nome, regiao, valor_total FROM {{jobs/state_mart}}
