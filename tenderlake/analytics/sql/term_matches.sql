-- Each open row of the relation `notices`, once for every watched term that it matches.
WITH texts AS (
    SELECT *, regexp_replace(
        ' ' || lower(strip_accents(objeto_compra)) || ' ', '[^a-z0-9]+', ' ', 'g'
    ) AS words
    FROM notices
    WHERE id IS NOT NULL AND data_encerramento >= '2026-03-01'
),
terms AS (
    SELECT *,
        regexp_replace(' ' || lower(strip_accents(termo)) || ' ', '[^a-z0-9]+', ' ', 'g') AS words
    FROM termos_monitorados
)
SELECT perfil_id, termo_id, texts.*
FROM texts JOIN terms ON terms.words <> ' ' AND contains(texts.words, terms.words)
WHERE terms.uf IS NULL OR upper(trim(terms.uf)) = upper(trim(texts.uf))
