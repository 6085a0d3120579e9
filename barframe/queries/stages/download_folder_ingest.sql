WITH lines AS (
    SELECT file_id, count(*) AS lines, min(date) AS first_date, max(date) AS last_date,
           sum(close) AS close_sum, sum(volume) AS volume_sum
    FROM ${csv_ingest}
    GROUP BY file_id
)
SELECT file_id, file_name, split_part(file_name, '_', 1) AS symbol,
       coalesce(strlen(content), 0) AS size_bytes, status, coalesce(lines.lines, 0) AS row_count,
       first_date, last_date, close_sum, volume_sum
FROM bar_files JOIN ${csv_file_audit} USING (file_id) LEFT JOIN lines USING (file_id)
