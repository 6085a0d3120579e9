SELECT * EXCLUDE (seq, copies)
FROM ${dedupe_first}
WHERE open + high + low + close + volume IS NOT NULL
