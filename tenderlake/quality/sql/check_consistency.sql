WITH tests AS (
    SELECT data_encerramento < data_abertura_proposta AS deadline_before_opening,
        data_coleta < data_publicacao_pncp AS collected_before_publication,
        valor_total_estimado < 0 AS negative_estimate,
        (valor_total_homologado > 0)::INTEGER + (valor_total_estimado = 0)::INTEGER = 2
            AS award_without_estimate,
        NOT regexp_full_match(orgao_cnpj, '[0-9]{14}') AS cnpj_format,
        NOT starts_with(numero_controle_pncp, orgao_cnpj || '-') AS control_number_agency
    FROM raw_licitacoes
),
tallies AS (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM tests)
SELECT rule, tally[1] AS tested, tally[2] AS failures
FROM tallies UNPIVOT (tally FOR rule IN (COLUMNS(*)))
