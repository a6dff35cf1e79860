SELECT licitacao_id, valor_total_estimado, is_alto_valor FROM {{jobs/enriched_view}}
