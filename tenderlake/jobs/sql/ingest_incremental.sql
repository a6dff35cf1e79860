SELECT * FROM raw_licitacoes
UNION ALL
SELECT * FROM {{plans/landing_rows}} ANTI JOIN raw_licitacoes USING (id)
