import time
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.sources.landing import land, landed_meanwhile


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}


def test_landing_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = land(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert counts.count() == 100 and counts.agg(F.sum("count")).first()[0] == 10_000


def test_a_table_landed_meanwhile_is_deleted_after_use(spark):
    with landed_meanwhile(spark.range(100), "numbers") as numbers:
        folder = Path(unquote(urlparse(numbers.inputFiles()[0]).path)).parent
        assert numbers.count() == 100 and folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_long_texts_go_to_python_in_small_batches(spark):
    def measure(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    texts = spark.range(0, 5_000, 1, 1).select(F.repeat(F.lit("x"), 2_000).alias("text"))
    batches = land(texts.mapInArrow(measure, "n long, size long"), "sizes").collect()
    assert sum(b.n for b in batches) == 5_000
    assert max(b.size for b in batches) < 3_000_000
    assert spark.conf.get(key) == before
