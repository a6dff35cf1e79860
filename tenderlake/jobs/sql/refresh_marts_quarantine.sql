WITH sound AS {{jobs/sound_rows}}
SELECT * FROM (WITH raw_licitacoes AS (FROM sound) FROM {{jobs/method_mart}})
