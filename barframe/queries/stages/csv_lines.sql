-- Every line of every file, split into its fields.
WITH lines AS (
    SELECT file_id, file_name, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM bar_files
    )
)
SELECT *, [
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS fields
FROM lines
