"""PySpark library for cleaning price bars and building indicators, views and training tables."""

from barframe.functions.windows import DAILY, Series
from barframe.operators.cleaning import clean_bars
from barframe.operators.features import add_features
from barframe.operators.labels import training_set
from barframe.operators.views import (
    daily_trend,
    monthly_summary,
    volatility_spikes,
    weekly_summary,
)
from barframe.plans.warehouse import Options, Warehouse
from barframe.session import create_session
from barframe.sources.csv_files import read_download_folder

__all__ = [
    "DAILY",
    "Options",
    "Series",
    "Warehouse",
    "add_features",
    "clean_bars",
    "create_session",
    "daily_trend",
    "monthly_summary",
    "read_download_folder",
    "training_set",
    "volatility_spikes",
    "weekly_summary",
]
