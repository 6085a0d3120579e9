WITH days AS (
    SELECT *, if(has_bar, {'x': day_index, 'o': open, 'h': high, 'l': low, 'c': close}, NULL) AS bar
    FROM ${calendar_bars}
), neighbours AS (
    SELECT *,
           last_value(bar IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date) AS a,
           last_value(bar IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date DESC) AS b
    FROM days
)
SELECT symbol, date,
       if(b.x > a.x, a.o + (b.o - a.o) / (b.x - a.x) * (day_index - a.x), a.o) AS open,
       if(b.x > a.x, a.h + (b.h - a.h) / (b.x - a.x) * (day_index - a.x), a.h) AS high,
       if(b.x > a.x, a.l + (b.l - a.l) / (b.x - a.x) * (day_index - a.x), a.l) AS low,
       if(b.x > a.x, a.c + (b.c - a.c) / (b.x - a.x) * (day_index - a.x), a.c) AS close,
       adj_close, coalesce(volume, 0) AS volume
FROM neighbours
WHERE a.x IS NOT NULL
