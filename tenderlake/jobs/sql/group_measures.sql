-- Every measure of the marts, for each `key` of the enriched rows in the relation `keyed`.
-- Amounts are whole ten-thousandths of a real, so that halves are rounded exactly.
WITH sums AS (
    SELECT key, count(*) AS total_licitacoes,
        count_if(is_ativa)::BIGINT AS total_ativas,
        count_if(is_alto_valor)::BIGINT AS total_alto_valor,
        sum((valor_total_estimado::DECIMAL(28, 4) * 10000)::HUGEINT) AS units,
        max(valor_total_estimado::DECIMAL(28, 4)) AS largest,
        count(DISTINCT uf) AS total_ufs,
        count(DISTINCT orgao_cnpj) AS total_orgaos,
        min(data_publicacao_pncp) AS primeira_publicacao,
        max(data_publicacao_pncp) AS ultima_publicacao
    FROM keyed
    GROUP BY key
),
shares AS (SELECT *, total_licitacoes AS n, sum(total_licitacoes) OVER () AS everything FROM sums)
SELECT *,
    sign(units) * ((abs(units) + 50) // 100) / 100 AS valor_total,
    sign(units) * ((abs(units) + 50 * n) // (100 * n)) / 100 AS valor_medio,
    round(largest, 2)::DOUBLE AS valor_maximo,
    ((2000 * total_ativas + n) // (2 * n)) / 10 AS pct_ativas,
    ((20000 * n + everything) // (2 * everything)) / 100 AS pct_do_total
FROM shares
