WITH keyed AS (
    SELECT *, struct_pack(modalidade_id, modalidade_nome) AS key FROM {{jobs/enriched_view}}
)
SELECT key.*, total_licitacoes, total_ativas, total_alto_valor, valor_total, valor_medio,
    total_ufs, total_orgaos, pct_do_total
FROM {{jobs/group_measures}}
