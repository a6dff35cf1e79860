WITH nulls AS (
    SELECT count(*) - count(COLUMNS([
        'licitacao_id', 'numero_controle_pncp', 'uf', 'orgao_cnpj', 'modalidade_nome',
        'valor_total_estimado'
    ]))
    FROM {{jobs/staging_view}}
)
SELECT 'not_null_' || name AS check_name, failures, failures = 0 AS passed
FROM nulls UNPIVOT (failures FOR name IN (COLUMNS(*)))
