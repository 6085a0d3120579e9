-- The feature table with one row per cell.
FROM (SELECT symbol, date, COLUMNS(* EXCLUDE (symbol, date))::DOUBLE FROM ${feature_table})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, date))))
