SELECT licitacao_id, valor_total_estimado, faixa_valor FROM {{jobs/enriched_view}}
