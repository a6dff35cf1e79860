WITH counted AS (
    SELECT *, count(licitacao_id) OVER (PARTITION BY licitacao_id) AS copies
    FROM {{jobs/staging_view}}
),
failures AS (
    SELECT unnest([
        if(licitacao_id IS NULL, 'not_null_licitacao_id', NULL),
        if(copies > 1, 'unique_licitacao_id', NULL),
        if(numero_controle_pncp IS NULL, 'not_null_numero_controle_pncp', NULL),
        if(uf IS NULL, 'not_null_uf', NULL),
        if(orgao_cnpj IS NULL, 'not_null_orgao_cnpj', NULL),
        if(modalidade_nome IS NULL, 'not_null_modalidade_nome', NULL)
    ]) AS check_name,
    licitacao_id, numero_controle_pncp, uf, orgao_cnpj, modalidade_nome, data_coleta
    FROM counted
)
SELECT * FROM failures WHERE check_name IS NOT NULL
