-- The feed's distinct messages, typed.
WITH raw_bars AS (SELECT DISTINCT * FROM bar_updates)
SELECT t.*, timezone('UTC', received_at)::DATE AS received_date
FROM ${typed_bars} AS t JOIN raw_bars USING (seq)
