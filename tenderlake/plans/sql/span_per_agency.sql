SELECT COLUMNS('^orgao_'), uf, municipio, regiao, primeira_publicacao, ultima_publicacao
FROM {{jobs/agency_mart}}
