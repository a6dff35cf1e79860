WITH notices AS (SELECT * FROM raw_licitacoes WHERE id IS NOT NULL),
links (member, link) AS (
    SELECT id, ['itself', id::VARCHAR] FROM notices
    UNION
    SELECT id, ['number', numero_controle_pncp] FROM notices WHERE numero_controle_pncp <> ''
    UNION
    SELECT id, ['tender', identificador_certame] FROM notices WHERE identificador_certame <> ''
    UNION
    SELECT id, ['case', orgao_cnpj, processo] FROM notices
    WHERE orgao_cnpj <> '' AND regexp_matches(processo, '[1-9]')
)
SELECT member AS id, root AS family_id, count(*) OVER (PARTITION BY root) AS family_size
FROM {{entities/group_roots}}
