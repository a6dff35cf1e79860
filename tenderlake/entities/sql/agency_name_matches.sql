WITH names AS (
    SELECT uf, municipio, orgao_razao_social AS name, count(*) AS notices
    FROM {{entities/signatures}}
    GROUP BY ALL
)
SELECT uf, municipio, a.name AS name_a, b.name AS name_b,
    levenshtein(a.name, b.name)::INTEGER AS distance, a.notices AS notices_a, b.notices AS notices_b
FROM names AS a JOIN names AS b USING (uf, municipio)
WHERE a.name < b.name AND distance <= 2
