SELECT * FROM pncp_dados_brutos WHERE uf = 'SP' ORDER BY id
