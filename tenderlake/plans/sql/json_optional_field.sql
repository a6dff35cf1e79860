SELECT id, amparo_legal_nome FROM {{plans/landing_rows}}
