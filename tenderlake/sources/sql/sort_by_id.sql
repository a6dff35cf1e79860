SELECT row_number() OVER (ORDER BY id) AS position, * FROM pncp_dados_brutos
