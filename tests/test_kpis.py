"""The daily KPI table merges recomputed dates in place.

Made-up sessions and orders land in the table folders in two steps; the
second step brings late orders for earlier sessions, one of them dated before
the first merge's last order. Merging only the
dates touched since the second step must leave the same table as one run
over all rows, and rerunning the merge must change nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

import oracle
from clickcart.plans import facts
from clickcart.sources.tables import table_path

SESSIONS = pa.schema([("website_session_id", pa.int64()), ("created_at", pa.timestamp("us")),
                      ("user_id", pa.int64()), ("is_repeat_session", pa.int32()),
                      ("utm_source", pa.string()), ("utm_campaign", pa.string()),
                      ("utm_content", pa.string()), ("device_type", pa.string()),
                      ("http_referer", pa.string())])
ORDERS = pa.schema([("order_id", pa.int64()), ("created_at", pa.timestamp("us")),
                    ("website_session_id", pa.int64()), ("primary_product_id", pa.int64()),
                    ("items_purchased", pa.int32()), ("price_usd", pa.decimal128(12, 2)),
                    ("cogs_usd", pa.decimal128(12, 2))])


def _add(data_dir: str, table: str, part: str, schema: pa.Schema, rows: list[tuple]) -> None:
    folder = table_path(data_dir, table)
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows))
    pq.write_table(pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, columns)}),
                   f"{folder}/{part}.parquet")


def _session(sid, when):
    return (sid, when, sid, 0, None, None, None, "mobile", None)


def _order(oid, sid, when, price):
    return (oid, when, sid, 1, 1, Decimal(price), Decimal("1.00"))


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_order_updates_its_session_date(spark, scratch):
    data, out = f"{scratch}/data", f"{scratch}/kpis"
    jan1, jan2, jan5 = (dt.datetime(2014, 1, d, 10) for d in (1, 2, 5))
    _add(data, "website_sessions", "a", SESSIONS, [_session(1, jan1), _session(2, jan2)])
    _add(data, "shop_orders", "a", ORDERS, [_order(1, 1, jan1, "10.00")])
    facts.merge_daily_kpis(spark, data, out)
    time.sleep(1.1)
    since = dt.datetime.now()

    _add(data, "website_sessions", "b", SESSIONS, [_session(3, jan5)])
    _add(data, "shop_orders", "b", ORDERS, [_order(2, 2, jan5, "20.00"), _order(3, 99, jan5, "5.00"),
                                      _order(4, 1, jan1 - dt.timedelta(hours=1), "7.00")])
    merged = facts.merge_daily_kpis(spark, data, out, since)
    once = _table(merged)
    by_date = {r[0]: r[1:3] for r in once}
    assert by_date == {dt.date(2014, 1, 1): (1, 2), dt.date(2014, 1, 2): (1, 1),
                       dt.date(2014, 1, 5): (1, 0)}
    ok, message = oracle.rows_match(once, oracle.duck_rows(facts.DAILY_SHOP_KPIS_SQL, data))
    assert ok, message
    again = _table(facts.merge_daily_kpis(spark, data, out, since))
    assert again == once
