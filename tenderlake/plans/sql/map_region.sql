SELECT licitacao_id, uf, regiao FROM {{jobs/enriched_view}}
