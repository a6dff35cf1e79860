WITH first_load AS {{jobs/ingest_full}}
SELECT * FROM first_load
UNION ALL
SELECT * FROM {{jobs/ingest_nested}} ANTI JOIN first_load USING (id)
