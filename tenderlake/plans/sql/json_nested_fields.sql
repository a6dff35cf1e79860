SELECT id, uf_nome, municipio, COLUMNS('^orgao_') FROM {{plans/landing_rows}}
