WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS x FROM ${clean_bars}
), anchors AS (
    SELECT * FROM days WHERE adj_close IS NOT NULL
)
SELECT d.symbol, d.date,
       if(b.x > a.x, a.adj_close + (b.adj_close - a.adj_close) * (d.x - a.x) / (b.x - a.x),
          a.adj_close) AS adj_close_filled,
       CASE WHEN a.x = d.x THEN 'given' WHEN a.x IS NULL THEN 'missing'
            WHEN b.x IS NULL THEN 'carried' ELSE 'interpolated' END AS fill_kind
FROM days AS d
ASOF LEFT JOIN anchors AS a ON d.symbol = a.symbol AND d.x >= a.x
ASOF LEFT JOIN anchors AS b ON d.symbol = b.symbol AND d.x <= b.x
