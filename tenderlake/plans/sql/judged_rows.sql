-- The rows of the relation `source`, each with its payload as `doc` if that is a JSON object,
-- and the `reason` for which it is rejected.
WITH typed AS (
    SELECT *, CASE WHEN json_valid(dados_json) THEN json_type(dados_json) END AS kind FROM source
),
documents AS (SELECT *, CASE WHEN kind = 'OBJECT' THEN dados_json::JSON END AS doc FROM typed)
SELECT * EXCLUDE (kind),
    CASE
        WHEN dados_json IS NULL THEN NULL
        WHEN kind IS NULL THEN 'malformed'
        WHEN kind <> 'OBJECT' THEN 'not_object'
        WHEN (doc->>'srp') NOT IN ('true', 'false') THEN 'bad_type'
        WHEN list_bool_or([
            NOT regexp_full_match(leaf, '[+-]?\d+') OR try_cast(leaf AS INTEGER) IS NULL
            FOR leaf IN [doc->>'anoCompra', doc->>'modalidadeId'] IF leaf IS NOT NULL
        ]) THEN 'bad_type'
    END AS reason
FROM documents
