SELECT symbol, date, rule_name, open, high, low, close
FROM (
    UNPIVOT (
        SELECT *, open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS non_positive_price,
               high < low AS high_below_low,
               open NOT BETWEEN low AND high AS open_outside_range,
               close NOT BETWEEN low AND high AS close_outside_range
        FROM ${clean_bars}
        WHERE volume > 0
    )
    ON non_positive_price, high_below_low, open_outside_range, close_outside_range
    INTO NAME rule_name VALUE is_broken
)
WHERE is_broken
