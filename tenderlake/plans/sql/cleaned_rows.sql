-- The accepted rows of the relation `source` as landing rows, with `entrega_id` and `lote`.
-- Lacking NFD, each letter is tried with every combining mark until the pair composes to it.
WITH converted AS (
    SELECT *,
        [
            regexp_replace(value, '^[\pZ\s\v\x{85}]+|[\pZ\s\v\x{85}]+$', '', 'g')
            FOR value IN [
                objeto, doc->>'objetoCompra', doc->>'$.orgaoEntidade.razaoSocial',
                doc->>'$.unidadeOrgao.municipioNome', uf
            ]
        ] AS stripped,
        [
            try_cast(regexp_extract(
                leaf, '^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
            ) AS TIMESTAMP)
            FOR leaf IN [
                doc->>'dataPublicacaoPncp', doc->>'dataAberturaProposta',
                doc->>'dataEncerramentoProposta'
            ]
        ] AS moments,
        [
            CASE
                WHEN regexp_full_match(leaf, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(leaf AS DOUBLE)) THEN leaf::DOUBLE
                ELSE 0
            END
            FOR leaf IN [doc->>'valorTotalEstimado', doc->>'valorTotalHomologado']
        ] AS amounts
    FROM {{plans/judged_rows}}
    WHERE reason IS NULL
),
decomposed AS (
    SELECT *, [
        array_to_string([
            CASE WHEN unicode(letter) < 192 THEN letter ELSE coalesce([
                strip_accents(letter) || chr(mark::INTEGER) FOR mark IN range(768, 816)
                IF nfc_normalize(strip_accents(letter) || chr(mark::INTEGER)) = letter
            ][1], letter) END
            FOR letter IN string_split(value, '')
        ], '')
        FOR value IN stripped
    ] AS texts
    FROM converted
)
SELECT id,
    doc->>'numeroControlePNCP' AS numero_controle_pncp,
    identificador_certame,
    (doc->>'anoCompra')::INTEGER AS ano_compra,
    upper(stripped[5]) AS uf,
    doc->>'$.unidadeOrgao.ufNome' AS uf_nome,
    texts[4] AS municipio,
    doc->>'$.orgaoEntidade.cnpj' AS orgao_cnpj,
    texts[3] AS orgao_razao_social,
    doc->>'$.orgaoEntidade.esferaId' AS orgao_esfera,
    doc->>'$.orgaoEntidade.poderId' AS orgao_poder,
    (doc->>'modalidadeId')::INTEGER AS modalidade_id,
    doc->>'modalidadeNome' AS modalidade_nome,
    doc->>'situacaoCompraNome' AS situacao_compra_nome,
    texts[1] AS objeto,
    texts[2] AS objeto_compra,
    amounts[1] AS valor_total_estimado,
    amounts[2] AS valor_total_homologado,
    (doc->>'srp')::BOOLEAN AS srp,
    doc->>'modoDisputaNome' AS modo_disputa_nome,
    doc->>'processo' AS processo,
    doc->>'numeroCompra' AS numero_compra,
    doc->>'$.amparoLegal.nome' AS amparo_legal_nome,
    moments[1] AS data_publicacao_pncp,
    moments[2] AS data_abertura_proposta,
    moments[3] AS data_encerramento,
    data_coleta,
    doc->>'linkSistemaOrigem' AS link_sistema_origem,
    entrega_id,
    lote
FROM decomposed
