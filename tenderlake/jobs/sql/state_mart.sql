WITH keyed AS (SELECT *, struct_pack(uf, uf_nome, regiao) AS key FROM {{jobs/enriched_view}})
SELECT key.*, total_licitacoes, total_ativas, total_alto_valor, valor_total, valor_medio,
    valor_maximo, total_orgaos, pct_ativas
FROM {{jobs/group_measures}}
