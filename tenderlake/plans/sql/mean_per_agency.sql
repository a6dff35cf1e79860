SELECT COLUMNS('^orgao_'), uf, municipio, regiao, valor_medio FROM {{jobs/agency_mart}}
