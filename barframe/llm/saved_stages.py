"""Checkpoint each stage of a corpus job, so that an interrupted job can resume."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from barframe.sources.files import FileSystemClient
from barframe.sources.parquet import ParquetTable
from barframe.sources.scratch import temporary_tables

logger = logging.getLogger(__name__)


def load_or_compute_stage(
    checkpoint_dir: str, name: str, docs: DataFrame, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's checkpoint, or compute and save it. Its input, ``docs``, must be a file scan.

    The manifest ``<name>.json`` in ``checkpoint_dir`` records the output table and the input and
    output row counts. A checkpoint is reused if it is complete and the input files are unchanged,
    so rerunning a stage invalidates all downstream stages. Code or parameter changes go undetected.

    Each attempt writes a new table and leaves earlier ones in place. The stage's temporary tables
    are deleted as soon as its output is saved.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(spark)
    manifest_path = f"{checkpoint_dir}/{name}.json"
    fingerprint = _fingerprint_input(docs)
    manifest = fs.read_record(manifest_path)
    if manifest and manifest["input"] == fingerprint:
        table = ParquetTable(spark, f"{checkpoint_dir}/{manifest['table']}")
        if table.is_complete():
            logger.info("stage %s: kept from an earlier run", name)
            return table.read()

    table_name = f"{name}-{uuid.uuid4().hex}"
    table = ParquetTable(spark, f"{checkpoint_dir}/{table_name}")
    with temporary_tables(spark):
        table.overwrite(compute())
    result_df = table.read()
    row_count = result_df.count()
    fs.write_record(
        manifest_path, {"input": fingerprint, "table": table_name, "rows": row_count}
    )
    logger.info("stage %s: %d rows in, %d out", name, fingerprint["rows"], row_count)
    return result_df


def _fingerprint_input(docs: DataFrame) -> dict[str, int | None]:
    """Return a scan's row count and a checksum of file paths, sizes and mtimes. No text is read."""
    metadata = docs.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    file_counts_df = docs.groupBy(file_hash.alias("stamp")).count()
    totals_df = file_counts_df.selectExpr(
        "coalesce(sum(count), 0) AS rows", "bit_xor(stamp) AS checksum"
    )
    return totals_df.first().asDict()
