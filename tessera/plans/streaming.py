"""Runnable streaming jobs over the ping files of a tables folder.

The stream source is every ``pings*.parquet`` file of the folder, oldest first;
new files dropped there are picked up by the next run, which resumes from the
saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.common import output
from tessera.streaming import pings as stream

BATCH_BYTES = 4 << 30  # files that arrived since the last run are taken together up to this size


def _source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/pings*.parquet"


def streaming_ping_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed pings appended exactly once as ping files arrive."""
    root = output(spark, tables_dir, "stream_index")
    return stream.index_stream(spark, _source(tables_dir), f"{root}/table", f"{root}/checkpoint",
                               BATCH_BYTES)


def streaming_cell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell profile kept current as ping files arrive, late rows included."""
    root = output(spark, tables_dir, "stream_state")
    stream.track_dwells(spark, _source(tables_dir), root, batch_bytes=BATCH_BYTES)
    return stream.current_profile(spark, root)


def streaming_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell rows kept current as ping files arrive, late rows included."""
    root = output(spark, tables_dir, "stream_state")
    stream.track_dwells(spark, _source(tables_dir), root, batch_bytes=BATCH_BYTES)
    return stream.current_dwells(spark, root)
