SELECT uf, uf_nome, regiao, valor_maximo FROM {{jobs/state_mart}}
