WITH split AS MATERIALIZED (FROM ${csv_lines}), picked AS (
    SELECT l.file_id, l.line_no, split_part(l.file_name, '_', 1) AS symbol,
           trim(l.fields[list_position(h.fields, 'date')], ' ')[:10] AS day,
           [trim(l.fields[list_position(h.fields, name)], ' ')
            FOR name IN ['open', 'high', 'low', 'close', 'adj_close', 'volume']] AS texts
    FROM split AS l
    JOIN split AS h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND l.line <> ''
      AND list_has_all(h.fields, ['date', 'open', 'high', 'low', 'close', 'volume'])
), typed AS (
    SELECT *, [
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
        FOR text IN texts
    ] AS numbers
    FROM picked
)
SELECT file_id, line_no, symbol,
       if(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day[:4] <> '0000', try_cast(day AS DATE),
          NULL) AS date,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       numbers[5] AS adj_close, numbers[6] AS volume
FROM typed
