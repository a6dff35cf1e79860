SELECT * FROM pncp_dados_brutos ORDER BY id
