"""Change-capture envelopes: Maxwell row changes and Debezium records.

Maxwell puts every business table in one topic as
``{database, table, type, ts, xid, commit, data, old}``; ``data`` is the row
after the change and ``old`` the previous values of the changed columns.
Both maps are read as ``map<string,string>``; numbers are quoted first, so
that each keeps its spelling (``10.50`` stays ``10.50``).  Debezium records carry ``before``/``after`` row images and an ``op``
code; they are normalised to the same envelope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from tidepool.operators.dedup import distinct_values

_S = StringType()
MAXWELL_SCHEMA = StructType([
    StructField("database", _S), StructField("table", _S), StructField("type", _S), StructField("ts", _S),
    StructField("data", MapType(_S, _S)), StructField("old", MapType(_S, _S)),
])
# A number outside of texts: skip everything else, texts as a whole, from the end of the last match.
_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def parse_change_log(records: DataFrame, tables: Sequence[str] = (), distinct: bool = True,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Maxwell JSON values into ``partition, offset, database, table, type, ts, data, old``.

    Only changes of ``tables`` are returned (all when empty); they are picked
    before anything is shuffled.  With ``distinct`` (the default), records with
    identical values count once: the copy earliest by (partition, offset) is
    kept, so replayed blocks do not repeat changes.  ``carry`` names further
    columns of ``records`` to keep.
    """
    recs = records.where(F.col("value").isNotNull())
    if tables:
        recs = recs.where(F.from_json("value", "table string")["table"].isin(*tables))
    if distinct:
        recs = distinct_values(recs, "value", ["partition", "offset"], carry)
    spelled = F.regexp_replace("value", _NUMBER, '$1"$2"')
    # a filter on the parsed value would parse each record a second time
    p = recs.withColumn("__m", F.explode(F.array_compact(F.array(F.from_json(spelled, MAXWELL_SCHEMA)))))
    return p.select("partition", "offset", "__m.database", "__m.table", "__m.type",
                    F.col("__m.ts").try_cast("long").alias("ts"), "__m.data", "__m.old", *carry)


def select_changes(changes: DataFrame, table: str, types: Sequence[str] | None = None,
                   database: str | None = None) -> DataFrame:
    """Changes of one table (optionally of some types and one database)."""
    cond = F.col("table") == F.lit(table)
    if types:
        cond = cond & F.col("type").isin(*types)
    if database is not None:
        cond = cond & (F.col("database") == F.lit(database))
    return changes.where(cond)


def data(c: str) -> F.Column:
    """The text of column ``c`` of the row after the change (null when absent)."""
    return F.col("data")[c]


def old(c: str) -> F.Column:
    """The previous text of column ``c`` on an update (null when absent or unchanged)."""
    return F.col("old")[c]


def column_transition(column: str, to: str, from_: str | None = None) -> F.Column:
    """Predicate: an update in which ``column`` changed to ``to`` (from ``from_``, or from any non-null value)."""
    cond = (F.col("type") == "update") & (data(column) == F.lit(to)) & old(column).isNotNull()
    if from_ is not None:
        cond = cond & (old(column) == F.lit(from_))
    return cond


ROW_IMAGE = StructType([StructField(n, _S) for n in
                        ("source_table", "sink_table", "sink_columns", "sink_pk", "sink_extend")])


def debezium_schema(row: StructType = ROW_IMAGE) -> StructType:
    return StructType([StructField("before", row), StructField("after", row), StructField("op", _S),
                       StructField("ts_ms", LongType())])


def parse_debezium(records: DataFrame, row: StructType = ROW_IMAGE) -> DataFrame:
    """Debezium JSON into ``partition, offset, op, ts_ms, before, after``; snapshot rows have ``op = 'r'``."""
    p = records.where(F.col("value").isNotNull()).withColumn("__d", F.from_json(F.col("value"), debezium_schema(row)))
    return p.where(F.col("__d").isNotNull()).select(
        "partition", "offset", F.col("__d.op").alias("op"), F.col("__d.ts_ms").alias("ts_ms"),
        F.col("__d.before").alias("before"), F.col("__d.after").alias("after"))


def materialize_changes(changes: DataFrame, keys: Sequence[str], order: Sequence[str], is_delete: F.Column,
                        carry: Sequence[str]) -> DataFrame:
    """Current table: the latest change per key by ``order``; a delete as the latest change removes the key.

    Uses ``max_by(row, struct(order...))`` in an aggregate with partial
    (map-side) aggregation, so hot keys are combined before the shuffle; the
    carried columns may be maps.
    """
    packed = F.struct(*[F.col(c) for c in order], is_delete.alias("__del"), *[F.col(c) for c in carry])
    g = changes.groupBy(*keys).agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("__last"))
    return g.where(~F.col("__last.__del")).select(*keys, *[F.col(f"__last.{c}").alias(c) for c in list(order) + list(carry)])
