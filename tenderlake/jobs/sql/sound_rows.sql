SELECT * FROM raw_licitacoes
QUALIFY count(id) OVER (PARTITION BY id) = 1
    AND numero_controle_pncp || uf || orgao_cnpj || modalidade_nome IS NOT NULL
