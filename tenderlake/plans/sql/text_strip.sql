WITH texts AS (SELECT id, objeto, objeto_compra, orgao_razao_social, municipio FROM raw_licitacoes)
SELECT id,
    regexp_replace(COLUMNS(* EXCLUDE (id)), '^[\pZ\s\v\x{85}]+|[\pZ\s\v\x{85}]+$', '', 'g')
FROM texts
