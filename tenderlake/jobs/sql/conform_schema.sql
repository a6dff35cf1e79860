WITH cells AS (
    SELECT linha,
        nullif(trim(COLUMNS('^(id|ano_compra|modalidade_id|srp|valor_.*|data_.*)$'), ' '), '')
    FROM licitacoes_texto
),
misfits AS (
    SELECT linha FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (linha)) INTO NAME name VALUE cell)
    WHERE NOT CASE
        WHEN name = 'srp' THEN lower(cell) IN ('true', 'false')
        WHEN name LIKE 'valor%' THEN isfinite(try_cast(cell AS DOUBLE)) IS TRUE
            AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN name LIKE 'data%' THEN try_cast(cell AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(cell, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
        ELSE regexp_full_match(cell, '[+-]?\d+')
            AND if(name = 'id', try_cast(cell AS BIGINT), try_cast(cell AS INTEGER)) IS NOT NULL
    END
),
typed AS (
    SELECT linha, id::BIGINT AS id, srp::BOOLEAN AS srp, COLUMNS('^(ano|modalidade)_')::INTEGER,
        COLUMNS('^valor_')::DOUBLE, COLUMNS('^data_')::TIMESTAMP
    FROM cells ANTI JOIN misfits USING (linha)
),
texts AS (
    SELECT COLUMNS(
        lambda name: NOT regexp_full_match(name, 'id|ano_compra|modalidade_id|srp|valor_.*|data_.*')
    )
    FROM licitacoes_texto
)
SELECT * FROM raw_licitacoes WHERE false
UNION ALL BY NAME
SELECT * FROM typed JOIN texts USING (linha)
