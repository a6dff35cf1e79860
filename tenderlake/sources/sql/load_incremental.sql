SELECT * FROM raw_licitacoes
UNION ALL
SELECT * FROM {{sources/load_bootstrap}} ANTI JOIN raw_licitacoes USING (id)
