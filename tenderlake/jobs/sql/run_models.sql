SELECT * FROM {{jobs/publish_views}}
UNION ALL
SELECT * FROM {{jobs/publish_marts}}
