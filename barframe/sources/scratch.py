"""Scratch folders on shared storage that all executors can access and that survives their loss."""

import functools
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barframe.sources.files import FileSystemClient
from barframe.sources.parquet import save_parquet

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _process_temp_dir().name


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Log and return a unique job output path under the shared folder. It is not cleaned up."""
    folder = f"{get_shared_folder(spark)}/barframe-{label}-{uuid.uuid4().hex}"
    logger.info("saving under %s", folder)
    return folder


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics. The table is deleted when the enclosing :func:`temporary_tables` context exits,
    or otherwise when the application ends.
    """
    spark = rows.sparkSession
    folder = FileSystemClient(spark).make_temporary_folder(
        _scoped_folder.get() or get_shared_folder(spark)
    )
    return save_parquet(rows, f"{folder}/{label}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that the current thread materialised within this context.

    This lets a long job keep the intermediate tables of only one step at a time. Results derived
    from them must be saved elsewhere before the context exits.
    """
    with FileSystemClient(spark).temporary_folder(get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@functools.cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="barframe-", ignore_cleanup_errors=True)
