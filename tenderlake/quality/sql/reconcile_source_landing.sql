SELECT id,
    CASE
        WHEN count(landed.id) = 0 THEN 'source_only'
        WHEN count(offered.id) = 0 THEN 'landing_only'
        WHEN bool_or(
            landed.situacao_compra_nome IS NOT DISTINCT FROM offered.situacao_compra_nome
            AND coalesce(landed.valor_total_estimado, 0) = offered.valor_total_estimado
            AND coalesce(landed.valor_total_homologado, 0) = offered.valor_total_homologado
            AND landed.data_encerramento IS NOT DISTINCT FROM offered.data_encerramento
        ) THEN 'same'
        ELSE 'stale'
    END AS status,
    count(landed.id) AS landing_rows
FROM raw_licitacoes AS landed FULL JOIN {{plans/landing_rows}} AS offered USING (id)
WHERE id IS NOT NULL
GROUP BY id
