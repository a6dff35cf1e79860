SELECT COLUMNS(*)::VARCHAR FROM raw_licitacoes WHERE false
UNION ALL BY NAME
SELECT * FROM licitacoes_texto
