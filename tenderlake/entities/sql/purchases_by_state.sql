WITH marked AS (
    SELECT uf, valor_total_estimado::DECIMAL(28, 4) AS estimate,
        licitacao_id IS NULL OR row_number() OVER (
            PARTITION BY family_id
            ORDER BY data_publicacao_pncp DESC NULLS LAST, data_coleta DESC NULLS LAST,
                licitacao_id DESC, estimate DESC, uf DESC NULLS LAST
        ) = 1 AS is_purchase
    FROM {{jobs/staging_view}} LEFT JOIN {{entities/notice_families}} ON id = licitacao_id
)
SELECT uf, count(*) AS notices, round(sum(estimate), 2)::DOUBLE AS notice_total,
    count(*) FILTER (is_purchase) AS purchases,
    round(sum(if(is_purchase, estimate, 0)), 2)::DOUBLE AS purchase_total
FROM marked
GROUP BY uf
