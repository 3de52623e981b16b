"""Orders and payments as streams, against a plain loop over the records in reading order."""

import datetime as dt
import json

import pytest

from oracle import data_root
from tidepool.sources.tables import read_table
from tidepool.streaming import orders
from tidepool.streaming.arrivals import replay

RECORD = "partition int, offset long, timestamp timestamp, value string"


def change(table, ts, row, **more):
    """A made-up change record."""
    return json.dumps({"database": "shop", "table": table, "ts": ts, "data": row, **more})


def expected(records):
    newest, seen, ordered, paid, late = None, set(), [], {}, 0
    for partition, offset, _, value in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        try:
            c = json.loads(value or "")
            row, ts, place = c["data"], c["ts"], (c["table"], c["type"])
        except (ValueError, KeyError, TypeError):
            continue
        is_order = place == ("order_info", "insert")
        if c.get("database") != "shop" or ts is None or not (
                is_order or place == ("payment_info", "update") and str(row.get("payment_status")) == "1602"):
            continue
        behind, newest = newest is not None and ts < newest - 905, max(newest or ts, ts)
        late += behind
        if behind or value in seen:
            continue
        seen.add(value)
        if is_order:
            ordered.append((partition, offset, str(row["id"]), ts))
        else:
            paid.setdefault(str(row["order_id"]), []).append(ts)
    out = []
    for *order, ts in ordered:
        times = [t for t in paid.get(order[2], []) if 0 <= t - ts <= 905]
        if times or newest > ts + 1810:
            out.append((*order, ts, min(times, default=None), "paid" if times else "timeout"))
    return sorted(out), late


def outcomes(df):
    return sorted(tuple(r) for r in df.select("partition", "offset", "order_id", "order_ts", "payment_ts", "outcome").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_of_stored_changes(spark, folder):
    root = f"{data_root()}/{folder}"
    records = read_table(spark, root, "db_change_records").select("partition", "offset", "timestamp", "value").collect()
    assert outcomes(orders.order_payment_timeout_streaming(spark, root)) == expected(records)[0]
