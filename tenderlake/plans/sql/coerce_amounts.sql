SELECT id, COLUMNS('^valor_') FROM {{plans/landing_rows}}
