WITH headers AS (
    SELECT file_id, list_contains(fields, 'adj_close') AS has_adj_close,
           [name FOR name IN ['date', 'open', 'high', 'low', 'close', 'volume']
            IF NOT list_contains(fields, name)] AS missing
    FROM ${csv_lines}
    WHERE line_no = 1
), counts AS (
    SELECT file_id, count(*) AS lines, count(date) AS dated, count(DISTINCT date) AS days,
           count(open + high + low + close + volume) AS complete
    FROM ${csv_ingest}
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN coalesce(content, '') = '' THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN lines IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
       if(status = 'missing_columns', array_to_string(missing, ','), NULL) AS missing_columns,
       coalesce(has_adj_close, false) AS has_adj_close, coalesce(lines, 0) AS data_rows,
       coalesce(lines - dated, 0) AS bad_date_rows,
       coalesce(lines - complete, 0) AS incomplete_rows, coalesce(dated - days, 0) AS repeated_rows
FROM bar_files LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
