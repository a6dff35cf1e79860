SELECT licitacao_id, COLUMNS('^(ano|mes)_(publicacao|encerramento)') FROM {{jobs/staging_view}}
