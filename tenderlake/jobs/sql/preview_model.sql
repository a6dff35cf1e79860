SELECT * FROM {{jobs/state_mart}}
ORDER BY total_licitacoes DESC, uf NULLS FIRST, uf_nome NULLS FIRST
LIMIT 20
