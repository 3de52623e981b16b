"""Landing an intermediate table once so that later steps read it instead of recomputing it.

A parsed, deduplicated change log or behaviour log feeds several joins in
one job.  Spark would recompute the JSON parsing and the deduplication
shuffle for every branch, because each branch prunes different columns and
the plans no longer match.  Writing the intermediate once as Parquet under
the session's shared checkpoint folder cuts that lineage; a ``partition_by``
column (such as the change log's ``table``) lets each branch read only its
own partition.

Nothing reads the shuffle files of such a write again, so Spark is told to
delete them as soon as it has ended.  A job that lands its steps then needs
disk for its largest step, not for all of them.

Rows that go to Python meanwhile travel in batches of bounded size.  Spark's
own bound is 64 MB, and the executor and its Python workers each hold a batch
or two per task, so long texts would take hundreds of megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tidepool.streaming.storage import new_run_dir

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@contextmanager
def _sparing(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile delete their shuffle files when they end, and send small batches to Python."""
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def land(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared folder and return a frame reading it back."""
    return _write(df, new_run_dir(df.sparkSession, f"landed/{name}"), partition_by)


@contextmanager
def landed_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`land`, but the files are deleted at the end of the block; what reads them must have run by then."""
    jvm, path = df.sparkSession._jvm, new_run_dir(df.sparkSession, f"landed/{name}")
    try:
        yield _write(df, path)
    finally:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with _sparing(spark):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store_by_day(df: DataFrame, day: Column, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``day`` to the new folder ``path`` and return the stored table.

    A filter on the returned ``day`` column reads only that day's files.  Rows
    without a readable day are stored under a null day.  Rebalancing gives each
    day few files and splits a large day over several tasks.
    """
    dated = df.withColumn("day", day)
    dated.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(dated.schema).parquet(path)
