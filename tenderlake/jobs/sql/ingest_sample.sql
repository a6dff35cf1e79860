SELECT * FROM {{plans/landing_rows}}
WHERE id IN (SELECT id FROM pncp_dados_brutos ORDER BY id LIMIT 500)
