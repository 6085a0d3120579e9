WITH RECURSIVE ranges AS (
    SELECT symbol, list(high - low) AS kept, count(*) AS days
    FROM ${clean_bars}
    GROUP BY symbol HAVING count(*) >= 2
), passes AS (
    SELECT symbol, kept, days, 1 AS number FROM ranges
    UNION ALL
    SELECT symbol, [value FOR value IN kept IF value <= threshold + 1e-9], days, number + 1
    FROM (SELECT *, list_avg(kept) + 2 * list_stddev_samp(kept) AS threshold FROM passes)
    WHERE list_max(kept) > threshold + 1e-9
)
SELECT symbol, number AS rounds, list_avg(kept) + 2 * list_stddev_samp(kept) AS threshold,
       len(kept) AS kept_days, days - len(kept) AS spike_days
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY symbol)
