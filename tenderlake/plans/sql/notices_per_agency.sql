SELECT COLUMNS('^orgao_'), uf, municipio, regiao, total_licitacoes FROM {{jobs/agency_mart}}
