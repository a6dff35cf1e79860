WITH texts AS (
    SELECT modalidade_id, count(*) OVER (PARTITION BY modalidade_id) AS method_notices,
        regexp_extract_all(lower(strip_accents(objeto_compra)), '[a-z0-9]+') AS words
    FROM raw_licitacoes
),
counts AS (
    SELECT modalidade_id, method_notices, word, count(*) AS notices
    FROM (SELECT *, unnest(list_distinct(words)) AS word FROM texts)
    WHERE length(word) >= 5
    GROUP BY ALL
)
SELECT modalidade_id,
    row_number() OVER (PARTITION BY modalidade_id ORDER BY notices DESC, word) AS position,
    word, notices, notices / method_notices * 100 AS pct_of_method
FROM counts
QUALIFY position <= 20
