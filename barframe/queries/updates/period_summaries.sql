SELECT 'week' AS grain, * EXCLUDE (volatility_abs_max) FROM ${weekly_summary}
UNION ALL
SELECT 'month', * FROM ${monthly_summary}
