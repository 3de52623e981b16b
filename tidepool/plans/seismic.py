"""SEG-Y jobs over the ``segy_files`` binary-file table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import segy
from tidepool.sources.tables import read_table
from tidepool.streaming.storage import new_run_dir


def segy_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segy_files")


def segy_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per file: text header and binary header fields."""
    return segy.segy_catalog(segy_files(spark, root))


def segy_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trace and gather counts per file."""
    return segy.segy_counts(segy.segy_catalog(segy_files(spark, root)))


def segy_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Files the converter rejects, with the reason."""
    return segy.segy_rejects(segy.segy_catalog(segy_files(spark, root)))


def segy_trace_headers(spark: SparkSession, root: str) -> DataFrame:
    """One row per trace with its eight header fields."""
    return segy.segy_trace_headers(segy_files(spark, root))


def segy_decode_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per trace with its samples decoded to doubles."""
    return segy.segy_decode_samples(segy_files(spark, root))


def segy_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The rows the converter writes: eight header fields and the decoded samples per trace."""
    return segy.segy_traces(segy_files(spark, root)).select(*segy.HEADER_FIELD_ORDER, "traceData")


def segy_range_read(spark: SparkSession, root: str, split_bytes: int | None = None) -> DataFrame:
    """Store the files in the shared folder and read their trace headers back by byte ranges, several per file.

    Ranges are a quarter of the mean file long, within 16 KB and 128 MB, unless ``split_bytes`` says otherwise.
    """
    folder, files = new_run_dir(spark, "segy_files"), segy_files(spark, root)
    stored = segy.store_files(files, folder)
    if split_bytes is None:
        split_bytes = min(max(int(files.agg(F.avg("length")).first()[0] or 0) // 4, 16 << 10), 128 << 20)
    spark.dataSource.register(segy.SegyDataSource)
    traces = spark.read.format("segy").option("splitBytes", split_bytes).option("samples", "false").load(folder)
    return traces.withColumnRenamed("path", "stored").join(stored, "stored").select("path", "trace_index", *segy.HEADER_FIELD_ORDER)
