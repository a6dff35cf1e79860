WITH folded AS (
    SELECT orgao_cnpj, upper(regexp_replace(
        strip_accents(COLUMNS(['uf', 'municipio', 'orgao_razao_social'])), '[^A-Za-z0-9]', '', 'g'
    ))
    FROM raw_licitacoes
)
SELECT * FROM folded WHERE uf <> '' AND municipio <> '' AND orgao_razao_social <> ''
