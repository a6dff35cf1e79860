SELECT licitacao_id, objeto, objeto_compra, amparo_legal_nome FROM {{jobs/staging_view}}
