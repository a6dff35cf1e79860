WITH spheres (code, label) AS (VALUES ('E', 'Estadual'), ('F', 'Federal'), ('M', 'Municipal')),
branches (code, label) AS (VALUES ('E', 'Executivo'), ('L', 'Legislativo'), ('J', 'Judiciário')),
-- Of two columns with one name, later references mean the first: here, the tidied one.
tidied AS (
    SELECT id AS licitacao_id, srp IS TRUE AS is_srp,
        upper(trim(COLUMNS(['uf', 'orgao_razao_social']))),
        trim(COLUMNS(['objeto', 'objeto_compra', 'amparo_legal_nome'])),
        coalesce(COLUMNS('^valor_'), 0),
        coalesce(spheres.label, 'Não informado') AS orgao_esfera,
        coalesce(branches.label, 'Não informado') AS orgao_poder,
        year(COLUMNS('^data_(publicacao|encerramento).*')) AS 'ano_\1',
        month(COLUMNS('^data_(publicacao|encerramento).*')) AS 'mes_\1',
        landing.*
    FROM raw_licitacoes AS landing
    LEFT JOIN spheres ON spheres.code = landing.orgao_esfera
    LEFT JOIN branches ON branches.code = landing.orgao_poder
)
SELECT licitacao_id, numero_controle_pncp, identificador_certame, uf, uf_nome, municipio,
    orgao_cnpj, orgao_razao_social, orgao_esfera, orgao_poder, modalidade_id, modalidade_nome,
    situacao_compra_nome, objeto, objeto_compra, valor_total_estimado, valor_total_homologado,
    is_srp, modo_disputa_nome, processo, numero_compra, ano_compra, amparo_legal_nome,
    link_sistema_origem, COLUMNS('^data_'), ano_publicacao, mes_publicacao, ano_encerramento,
    mes_encerramento
FROM tidied
