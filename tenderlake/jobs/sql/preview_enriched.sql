SELECT * FROM {{jobs/enriched_view}} ORDER BY ALL NULLS LAST LIMIT 20
