WITH unsigned_zeros AS (
    SELECT * REPLACE (
        if(valor_total_estimado = 0, 0, valor_total_estimado) AS valor_total_estimado,
        if(valor_total_homologado = 0, 0, valor_total_homologado) AS valor_total_homologado
    )
    FROM raw_licitacoes
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM unsigned_zeros)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text,
        (SELECT count(*) FROM raw_licitacoes) AS total_rows
    FROM (DESCRIBE raw_licitacoes)
)
SELECT column_name, total_rows,
    (total_rows - coalesce(sum(n), 0))::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(n), 0) AS top_value_rows,
    if(is_text, sum(if(regexp_full_match(value, '[\pZ\s\v\x{85}]*'), n, 0)), NULL)::BIGINT
        AS blank_rows,
    if(is_text, max(length(value)), NULL) AS max_length
FROM declared LEFT JOIN counts USING (column_name)
GROUP BY column_name, total_rows, is_text
