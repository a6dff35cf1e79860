WITH staged AS {{jobs/staging_view}},
counts (check_name, failures) AS (
    SELECT 'accepted_values_orgao_esfera', count(DISTINCT orgao_esfera) FROM staged
    WHERE orgao_esfera NOT IN ('Estadual', 'Federal', 'Municipal', 'Não informado')
    UNION ALL
    SELECT 'accepted_values_orgao_poder', count(DISTINCT orgao_poder) FROM staged
    WHERE orgao_poder NOT IN ('Executivo', 'Legislativo', 'Judiciário', 'Não informado')
)
SELECT *, failures = 0 AS passed FROM counts
