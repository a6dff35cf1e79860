SELECT 'unique_licitacao_id' AS check_name, count(id) AS failures, failures = 0 AS passed
FROM (SELECT id FROM raw_licitacoes GROUP BY id HAVING count(*) > 1)
