WITH samples AS (
    SELECT symbol, date, COLUMNS(* EXCLUDE (symbol, date))::DOUBLE FROM ${training_set}
    -- A row of nulls keeps all pairs in the result when there are no samples.
    UNION ALL BY NAME SELECT '' AS symbol, DATE '-infinity' AS date
), cells AS MATERIALIZED (
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, date))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value) AS row_count,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
           AS correlation
FROM cells AS a JOIN cells AS b USING (symbol, date)
WHERE a.feature < b.feature
GROUP BY 1, 2
