SELECT id, strip_accents(COLUMNS(* EXCLUDE (id))) FROM {{plans/text_strip}}
