"""Tests for the physical plan properties that queries need to scale to large inputs."""

import contextlib
import datetime
import io
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from barframe.operators.cleaning import clean_bars
from barframe.operators.features import add_features
from barframe.operators.labels import training_set
from barframe.operators.quality import find_rejected_rows
from barframe.operators.views import VIEWS
from barframe.queries import inputs, market, quality, signals, views
from barframe.sources.csv_tables import sort_within_symbol_partitions
from barframe.sources.periods import full_partition_range
from barframe.sources.symbol_table import SymbolTable
from barframe.sources.tables import read_table
from barframe.streaming.rollups import DailyBarJob
from tests.builders import NOON, make_bar, table


def explain_plan(rows) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def find_plan_ancestors(rows, leaf: str) -> list[str]:
    """Return the ancestor operators, nearest first, of each plan line that contains ``leaf``."""
    ancestors, paths = [], []
    for line in explain_plan(rows).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, text) for level, text in ancestors if level < depth]
        if leaf in line:
            paths.append("\n".join(text for _, text in reversed(ancestors)))
        ancestors.append((depth, line))
    assert paths, explain_plan(rows)
    return paths


def shuffle_keys(rows) -> list[str]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    matches = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", explain_plan(rows))
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize(
    "query",
    [
        inputs.training,
        views.daily_trend,
        views.volatility_spikes,
        views.weekly_volume,
        views.robust_spike_threshold,
        signals.crossover_trades,
        signals.trend_window_sweep,
        quality.series_coverage,
    ],
)
def test_series_query_shuffles_once_by_symbol_and_date_then_once_by_symbol(
    spark, sample_dir, query
):
    df = query(spark, sample_dir)
    assert shuffle_keys(df) == ["symbol", "symbol, date"]
    assert not re.search("SinglePartition|Python|Join", explain_plan(df))


def test_deduplication_uses_partial_hash_aggregate_before_first_shuffle(
    spark, sample_dir
):
    pre_shuffle_plan = explain_plan(inputs.clean(spark, sample_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"\+- HashAggregate.*partial_min_by", pre_shuffle_plan)


def test_bucketing_by_symbol_adds_no_extra_shuffle(spark, sample_dir):
    clean_df = clean_bars(read_table(spark, sample_dir, "raw_bars"), partitions=5)
    assert shuffle_keys(add_features(clean_df).repartition(5, "symbol")) == [
        "symbol",
        "symbol, date",
    ]


def test_queries_on_bucketed_stage_table_do_not_shuffle(spark, sample_dir, tmp_path):
    stage_table = SymbolTable(spark, str(tmp_path), 3)
    stage_table.overwrite(inputs.clean(spark, sample_dir))
    features_df = add_features(stage_table.read())
    export_df = sort_within_symbol_partitions(training_set(features_df))
    for df in (export_df, *(view(features_df) for view in VIEWS.values())):
        assert shuffle_keys(df) == [] and "Bucketed: true" in explain_plan(df)

    tails_df = stage_table.read().filter("date > '2024-12-01'")
    cutoffs_df = tails_df.groupBy("symbol").agg(F.min("date").alias("cut"))
    spliced_df = stage_table.spliced(
        full_partition_range(range(3)), cutoffs_df, tails_df
    )
    plan_above_scan = explain_plan(add_features(spliced_df)).partition(
        "Bucketed: true"
    )[0]
    assert "Exchange" not in plan_above_scan


def test_symbol_filter_is_pushed_down_and_unused_columns_are_pruned(spark, sample_dir):
    plan = explain_plan(
        inputs.features(spark, sample_dir).filter("symbol = 'A'").select("sma_10")
    )
    assert "EqualTo(symbol,A)" in plan
    assert not re.search("adj_close|stddev|POWER", plan)


def test_volume_leaders_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = explain_plan(market.weekly_volume_leaders(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_find_rejected_rows_joins_on_seq_without_window(spark, sample_dir):
    plan = explain_plan(find_rejected_rows(read_table(spark, sample_dir, "raw_bars")))
    assert "Window" not in plan and re.search(r"Join \[seq#\d+L\]", plan)


def test_earnings_summary_column_is_pruned(spark, sample_dir):
    assert "summary" not in explain_plan(
        market.spike_event_alignment(spark, sample_dir)
    )


def test_intraday_batch_prunes_date_partitions_and_aggregates_before_shuffle(
    rigid_spark, tmp_path
):
    empty_time_zones_df = table(rigid_spark, [], "symbol STRING, time_zone STRING")
    job = DailyBarJob(rigid_spark, str(tmp_path), empty_time_zones_df)
    job.daily.upsert = Mock()
    for revision, day_offsets in [(1, (0, 1, 2)), (2, (2.1,))]:
        bars = [
            make_bar(0, None, 1, bar_time=NOON + datetime.timedelta(n))
            for n in day_offsets
        ]
        job._save(table(rigid_spark, bars, "intraday_bars"), revision)
    totals_df = job.daily.upsert.call_args.args[0]

    for scan_ancestors in find_plan_ancestors(totals_df, "FileScan parquet [symbol#"):
        plan_segments = re.split(
            r"hashpartitioning\(symbol#\d+, date#\d+, \d+", scan_ancestors
        )
        assert "HashAggregate" in plan_segments[0]
    for pruned_file in tmp_path.glob("intraday/*/*/date=2025-01-0[23]/part-*"):
        pruned_file.write_text("made unreadable for the test")
    assert [row.bar_count for row in totals_df.collect()] == [2]
