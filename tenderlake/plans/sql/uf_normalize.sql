SELECT id, upper(regexp_replace(uf, '^[\pZ\s\v\x{85}]+|[\pZ\s\v\x{85}]+$', '', 'g')) AS uf
FROM pncp_dados_brutos
