SELECT * EXCLUDE (dados_json) FROM pncp_dados_brutos ANTI JOIN {{jobs/payload_rejects}} USING (id)
