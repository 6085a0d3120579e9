"""Data quality reports on rejected rows, filled gaps and anomalies that pass cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, min_by, when

from barframe.functions.dates import business_day_number, is_business_day
from barframe.functions.windows import DAILY
from barframe.operators.cleaning import (
    deduplicate_by_arrival,
    has_key,
    is_complete,
    is_traded,
    is_valid,
    filter_traded,
    parse_raw_bars,
)
from barframe.operators.stacking import union_all
from barframe.schemas import BAR_KEY, MEASURES, PRICES

BAR_RULES = {
    "non_positive_price": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "open_outside_range": "open < low OR open > high",
    "close_outside_range": "close < low OR close > high",
}


def with_defect_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``, the first row-level check that a raw row fails, or null if it passes all.

    The reasons are ``no_symbol``, ``bad_date``, ``incomplete``, ``not_traded`` and ``weekend``.
    The raw columns are left unchanged so that the row can be quarantined.
    """
    reason = (
        when(isnull("symbol"), "no_symbol")
        .when(isnull("date"), "bad_date")
        .when(~is_complete(), "incomplete")
        .when(~is_traded(), "not_traded")
        .when(~is_business_day(), "weekend")
    )
    parsed = parse_raw_bars(raw.selectExpr("*", "struct(*) AS _raw"))
    return parsed.select("_raw.*", reason.alias("reason"))


def find_unparseable_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows with a missing symbol or an invalid date, with the ``reason``."""
    return with_defect_reason(raw).filter("reason IN ('no_symbol', 'bad_date')")


def find_unusable_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that are unparseable or are not valid bars, with the ``reason``."""
    return with_defect_reason(raw).filter("reason != 'weekend'")


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning rejects, unchanged and with the ``reason``.

    First arrivals are identified by a join on the unique ``seq``. A join on symbol and date
    would shuffle all duplicates of a bar to a single task.
    """
    first_arrivals = deduplicate_by_arrival(parse_raw_bars(raw)).selectExpr(
        "seq", "true AS _came_first"
    )
    reason = (
        "IF(_came_first OR reason IN ('no_symbol', 'bad_date'), reason, 'duplicate')"
    )
    return (
        with_defect_reason(raw)
        .join(first_arrivals, "seq", "left")
        .selectExpr("* EXCEPT (reason, _came_first)", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )


def find_restated_days(raw: DataFrame) -> DataFrame:
    """Return the days with conflicting versions, and whether deduplication loses a valid bar."""
    versions = (
        parse_raw_bars(raw)
        .filter(has_key())
        .groupBy(*BAR_KEY, *MEASURES)
        .agg(
            expr("count(*) AS copies"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
        .withColumn("is_valid", is_valid())
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS versions"),
            expr("min_by(close, first_seq) AS first_close"),
            expr("max_by(close, last_seq) AS latest_close"),
            expr("any(is_valid) AND NOT min_by(is_valid, first_seq) AS good_copy_lost"),
        )
        .filter("versions > 1")
    )


def find_inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Return the traded weekday bars that violate :data:`BAR_RULES`, one row per ``rule_name``.

    Passing valid bars gives the same result as clean bars and avoids the shuffle by symbol.
    """
    violations = ", ".join(
        f"IF({rule}, '{name}', NULL)" for name, rule in BAR_RULES.items()
    )
    return (
        filter_traded(bars)
        .filter(is_business_day())
        .selectExpr(*BAR_KEY, f"explode(array({violations})) AS rule_name", *PRICES)
        .filter("rule_name IS NOT NULL")
    )


def series_coverage(raw: DataFrame) -> DataFrame:
    """Count each symbol's raw rows, valid bars and the rows that cleaning has to fill.

    Filled days are counted from the gaps between bars, without generating the rows.
    """
    symbol_days = (
        parse_raw_bars(raw)
        .filter("symbol IS NOT NULL")
        .groupBy(*BAR_KEY)
        .agg(expr("count(*) AS copies"), min_by(is_valid(), "seq").alias("is_valid"))
        .selectExpr("*", "IF(is_valid, date, NULL) AS valid_date")
        .withColumn("valid_day", business_day_number("valid_date"))
        .withColumn("traded_day", when(is_business_day(), expr("valid_day")))
        .withColumn("previous_traded_day", DAILY.before("max(traded_day)"))
    )
    clean_rows = "coalesce(bigint(max(valid_day) - min(traded_day) + 1), 0)"
    inner_gap = "max(traded_day - previous_traded_day - 1)"
    trailing_gap = "max(valid_day) - max(traded_day)"
    return symbol_days.groupBy("symbol").agg(
        expr("sum(copies) AS raw_rows"),
        expr("count(date) AS distinct_days"),
        expr("count(valid_date) AS valid_bars"),
        expr("min(valid_date) AS first_date"),
        expr("max(valid_date) AS last_date"),
        expr(f"{clean_rows} AS clean_rows"),
        expr(f"{clean_rows} - count(traded_day) AS filled_rows"),
        expr(f"greatest({inner_gap}, {trailing_gap}, 0L) AS longest_gap"),
    )


def find_gap_runs(
    clean: DataFrame, instruments: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each run of consecutive filled days, with its number of exchange holidays."""
    closed_days = holidays.selectExpr(
        "exchange_code", "holiday_date AS date", "true AS is_closed"
    )
    filled_days = (
        clean.withColumns(
            {
                "traded_before": DAILY.so_far("count_if(volume > 0)"),
                "traded_in_all": DAILY.whole("count_if(volume > 0)"),
            }
        )
        .filter("volume = 0")
        .join(instruments.select("symbol", "exchange_code"), "symbol", "left")
        .join(closed_days.distinct(), ["exchange_code", "date"], "left")
    )
    return (
        filled_days.groupBy("symbol", "traded_before")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("int(count(*)) AS gap_days"),
            expr("int(count(is_closed)) AS holiday_days"),
            expr(
                """CASE count(is_closed) WHEN count(*) THEN 'holiday' WHEN 0 THEN 'missing'
                   ELSE 'mixed' END AS cause"""
            ),
            expr("traded_before = max(traded_in_all) AS is_trailing"),
        )
        .drop("traded_before")
    )


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return each run of at least ``min_bars`` traded weekday bars with an unchanged close.

    A feed that keeps repeating its last price passes cleaning, but it flattens every indicator
    and causes each of those days to be labelled as not rising.
    """
    return (
        filter_traded(bars)
        .filter(is_business_day())
        .withColumn("change", DAILY.change("close"))
        .withColumn("run", DAILY.so_far("count_if(change != 0)"))
        .groupBy("symbol", "run")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("count(*) AS bar_count"),
            expr("max(close) AS close"),
            expr("sum(volume) AS volume_sum"),
        )
        .filter(f"bar_count >= {min_bars}")
        .drop("run")
    )


def find_price_jumps(bars: DataFrame, min_ratio: float = 1.25) -> DataFrame:
    """Return the traded weekdays whose close rises or falls by a factor of at least ``min_ratio``.

    Features use unadjusted prices, so a stock split looks like a crash. ``cause`` is
    ``adjustment`` if the adjusted close does not jump, ``market`` if it also jumps, and
    ``unknown`` if either day has no adjusted close.
    """

    def is_jump_sql(ratio: str) -> str:
        return f"({ratio} >= {min_ratio} OR {ratio} * {min_ratio} <= 1)"

    return (
        filter_traded(bars)
        .filter(is_business_day() & expr("close > 0"))
        .selectExpr(*BAR_KEY, "close", "IF(adj_close > 0, adj_close, NULL) AS adjusted")
        .withColumns(
            {f"previous_{name}": DAILY.previous(name) for name in ("close", "adjusted")}
        )
        .selectExpr(
            *BAR_KEY,
            "previous_close",
            "close",
            "close / previous_close AS ratio",
            f"""CASE {is_jump_sql("adjusted / previous_adjusted")}
                WHEN true THEN 'market' WHEN false THEN 'adjustment' ELSE 'unknown' END AS cause""",
        )
        .filter(is_jump_sql("ratio"))
    )


def reconcile_volume(
    valid: DataFrame, clean: DataFrame, weekly: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return each symbol's total volume at every stage and its counts of zero-volume periods."""
    stage_volumes = [
        valid.selectExpr(
            "symbol",
            "volume AS valid_volume",
            "IF(weekday(date) > 4, volume, 0) AS weekend_volume",
        ),
        clean.selectExpr("symbol", "volume AS daily_volume"),
        weekly.selectExpr("symbol", "volume_sum AS weekly_volume"),
        monthly.selectExpr("symbol", "volume_sum AS monthly_volume"),
    ]
    combined = union_all(stage_volumes)
    return combined.groupBy("symbol").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in combined.columns[1:]],
        expr("count_if(weekly_volume = 0) AS dead_weeks"),
        expr("count_if(monthly_volume = 0) AS dead_months"),
    )
