SELECT 'daily_trend' AS view_name, * FROM ${daily_trend}
UNION ALL BY NAME SELECT 'volatility_spikes' AS view_name, * FROM ${volatility_spikes}
UNION ALL BY NAME SELECT 'weekly_summary' AS view_name, * FROM ${weekly_summary}
UNION ALL BY NAME SELECT 'monthly_summary' AS view_name, * FROM ${monthly_summary}
