SELECT * FROM {{quality/check_not_null}}
UNION ALL
SELECT * FROM {{quality/check_unique}}
UNION ALL
SELECT * FROM {{quality/check_accepted_values}}
