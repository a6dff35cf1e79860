WITH notices AS (SELECT * FROM raw_licitacoes)
SELECT perfil_id, id, count(DISTINCT termo_id) AS matched_terms, min(termo_id) AS first_termo_id
FROM {{analytics/term_matches}}
GROUP BY ALL
