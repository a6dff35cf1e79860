SELECT modalidade_id, modalidade_nome, total_ufs, total_orgaos FROM {{jobs/method_mart}}
