SELECT id, COLUMNS('^data_') FROM {{plans/landing_rows}}
