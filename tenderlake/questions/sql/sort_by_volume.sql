SELECT
    row_number() OVER (
        ORDER BY total_licitacoes DESC, orgao_cnpj NULLS FIRST, orgao_razao_social NULLS FIRST,
            orgao_esfera, orgao_poder, uf NULLS FIRST, municipio NULLS FIRST, regiao
    ) AS position,
    rank() OVER (ORDER BY total_licitacoes DESC) AS volume_rank,
    *
FROM {{plans/notices_per_agency}}
