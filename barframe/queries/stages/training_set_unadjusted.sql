SELECT * FROM (SELECT * EXCLUDE (adj_close) FROM ${labelled_features}) WHERE COLUMNS(*) IS NOT NULL
