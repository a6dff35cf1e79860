SELECT licitacao_id, is_srp, COLUMNS('^data_') FROM {{jobs/staging_view}}
