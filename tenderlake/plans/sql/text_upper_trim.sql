SELECT licitacao_id, uf, orgao_razao_social FROM {{jobs/staging_view}}
