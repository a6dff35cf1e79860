WITH source AS (SELECT * FROM pncp_dados_brutos),
leaves (leaf) AS (
    VALUES ('dataPublicacaoPncp'), ('dataAberturaProposta'), ('dataEncerramentoProposta'),
        ('valorTotalEstimado'), ('valorTotalHomologado')
),
stated AS (
    SELECT leaf, id, doc->>leaf AS value
    FROM leaves LEFT JOIN {{plans/judged_rows}} ON reason IS NULL
),
judged AS (
    SELECT *, if(
        leaf LIKE 'data%',
        try_cast(regexp_extract(
            value, '^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
        ) AS TIMESTAMP) IS NOT NULL,
        regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(value AS DOUBLE)) IS TRUE
    ) AS fits
    FROM stated
)
SELECT leaf, count(id) - count(value) AS missing, count(value) FILTER (fits) AS parsed,
    count(value) FILTER (NOT fits) AS lost,
    min(id) FILTER (value IS NOT NULL AND NOT fits) AS first_lost_id
FROM judged
GROUP BY leaf
