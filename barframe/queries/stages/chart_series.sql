WITH trend AS (FROM ${daily_trend}), spikes AS (FROM ${volatility_spikes})
SELECT 'daily_price_trend' AS chart, 'close' AS series, symbol, date, close AS value FROM trend
UNION ALL SELECT 'daily_price_trend', 'ma_close_30d', symbol, date, ma_close_30d FROM trend
UNION ALL SELECT 'rsi_zones', 'rsi_14', symbol, date, rsi_14 FROM trend
UNION ALL SELECT 'volatility_spikes', 'volatility_abs', symbol, date, volatility_abs FROM spikes
UNION ALL SELECT 'volatility_spikes', 'spike', symbol, date, volatility_abs FROM spikes
          WHERE is_spike
UNION ALL SELECT 'weekly_volume', 'volume_sum', symbol, date, volume_sum FROM ${weekly_summary}
