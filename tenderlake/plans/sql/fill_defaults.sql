SELECT licitacao_id, COLUMNS('^valor_'), is_srp FROM {{jobs/staging_view}}
