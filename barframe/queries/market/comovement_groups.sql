WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS a, unnest([symbol_b, symbol_a]) AS b
    FROM ${peer_correlations}
    WHERE correlation >= 0.6
), reached AS (
    SELECT symbol, symbol AS member FROM ${clean_bars}
    UNION
    SELECT symbol, b FROM reached JOIN links ON a = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = symbol) AS link_count
FROM reached
GROUP BY symbol
