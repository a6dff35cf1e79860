SELECT licitacao_id, orgao_esfera FROM {{jobs/staging_view}}
