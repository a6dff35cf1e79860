WITH notices AS (
    SELECT * FROM raw_licitacoes
    WHERE id IS NOT NULL AND orgao_cnpj IS NOT NULL AND data_publicacao_pncp IS NOT NULL
        AND regexp_matches(processo, '[1-9]')
)
SELECT DISTINCT ON (1, 2, 3, 4)
    cancelled.id, cancelled.orgao_cnpj, cancelled.processo, cancelled.data_publicacao_pncp,
    later.id AS next_id, later.data_publicacao_pncp AS next_publication,
    next_publication::DATE - cancelled.data_publicacao_pncp::DATE AS days_between
FROM notices AS cancelled LEFT JOIN notices AS later
    ON later.orgao_cnpj = cancelled.orgao_cnpj AND later.processo = cancelled.processo
    AND later.id <> cancelled.id AND later.data_publicacao_pncp > cancelled.data_publicacao_pncp
WHERE cancelled.situacao_compra_nome IN ('Revogada', 'Anulada')
ORDER BY next_publication, next_id
