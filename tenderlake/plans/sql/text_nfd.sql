SELECT id, objeto, objeto_compra, orgao_razao_social, municipio FROM {{plans/landing_rows}}
