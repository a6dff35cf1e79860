SELECT group_cnpj,
    first(orgao_cnpj ORDER BY records.notices DESC, orgao_cnpj) AS main_cnpj,
    any_value(orgao_razao_social ORDER BY records.notices DESC, orgao_cnpj) AS orgao_razao_social,
    any_value(group_size) AS tax_ids,
    any_value(group_notices) AS notices,
    sum(estimate_total) AS estimate_total
FROM {{entities/agency_master_record}} AS records
JOIN {{entities/agency_identity_groups}} USING (orgao_cnpj)
GROUP BY group_cnpj
