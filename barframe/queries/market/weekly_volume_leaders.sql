SELECT exchange_code, date, row_number() OVER (w ORDER BY volume_sum DESC, symbol)::INT AS place,
       symbol, volume_sum, volume_sum / sum(volume_sum) OVER w AS volume_share
FROM ${exchange_weeks}
WHERE volume_sum > 0
WINDOW w AS (PARTITION BY exchange_code, date)
QUALIFY place <= 10
