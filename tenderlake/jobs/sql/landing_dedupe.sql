SELECT DISTINCT ON (id) * FROM raw_licitacoes
WHERE id IS NOT NULL
ORDER BY data_coleta DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
