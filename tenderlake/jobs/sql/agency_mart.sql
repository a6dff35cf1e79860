WITH keyed AS (
    SELECT *, struct_pack(
        orgao_cnpj, orgao_razao_social, orgao_esfera, orgao_poder, uf, municipio, regiao
    ) AS key
    FROM {{jobs/enriched_view}}
)
SELECT key.*, total_licitacoes, total_ativas, total_alto_valor, valor_total, valor_medio,
    primeira_publicacao, ultima_publicacao, pct_ativas
FROM {{jobs/group_measures}}
