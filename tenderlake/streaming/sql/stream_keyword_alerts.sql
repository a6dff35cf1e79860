WITH notices AS {{plans/delivered_rows}}
SELECT DISTINCT ON (perfil_id, id) perfil_id, id, lote, termo_id AS first_termo_id
FROM {{analytics/term_matches}}
ORDER BY lote, termo_id
