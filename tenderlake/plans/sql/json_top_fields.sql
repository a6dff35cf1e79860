SELECT * EXCLUDE (
    identificador_certame, uf, objeto, data_coleta, uf_nome, municipio,
    orgao_cnpj, orgao_razao_social, orgao_esfera, orgao_poder, amparo_legal_nome
)
FROM {{plans/landing_rows}}
