"""Queries that backfill the streaming jobs from stored tables in several batches with restarts."""

from pyspark.sql import DataFrame, SparkSession
from barframe.queries import inputs
from barframe.schemas import BAR_KEY
from barframe.sources.scratch import new_output_folder
from barframe.sources.tables import read_table
from barframe.streaming.downloads import CsvIngestJob
from barframe.streaming.feed import FirstBarsJob, SpikeAlertJob, WeeklyVolumeJob
from barframe.streaming.indicators import IndicatorStateJob
from barframe.streaming.rollups import DailyBarJob, FeedHealthJob
