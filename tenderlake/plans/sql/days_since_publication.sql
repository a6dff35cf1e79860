SELECT licitacao_id, data_publicacao_pncp, dias_desde_publicacao FROM {{jobs/enriched_view}}
