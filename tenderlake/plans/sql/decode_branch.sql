SELECT licitacao_id, orgao_poder FROM {{jobs/staging_view}}
