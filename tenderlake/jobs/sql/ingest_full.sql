SELECT * FROM {{plans/landing_rows}}
