"""Event decoding, validation and the floored ledger against a plain Python loop."""

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from shelfwise.operators import events as ev
from shelfwise.sources.tables import SCHEMAS, read_table

# Messages made up for the test, including malformed and dirty ones.
MESSAGES = [
    '{"user_id": 1, "product_id": "A-1", "quantity": 5, "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00+05:30"}',
    '{"user_id": "2", "product_id": "B-1", "quantity": "-3", "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00.123456Z"}',
    '{"user_id": 1, "product_id": "", "quantity": 5, "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00Z"}',
    '{"user_id": 0, "product_id": "A-1", "quantity": 5, "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00Z"}',
    '{"user_id": 1, "product_id": "A-1", "quantity": 0, "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00Z"}',
    '{"user_id": 1, "product_id": "A-1", "quantity": 5, "transaction_type": "REFUND", "timestamp": "2026-01-01T10:00:00Z"}',
    '{"user_id": 1, "product_id": "A-1", "quantity": 5.0, "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00Z"}',
    '{"user_id": 1, "product_id": 17, "quantity": 5, "transaction_type": "SALE", "timestamp": "2026-01-01T10:00:00Z"}',
    '{"user_id": 1, "product_id": "A-1", "quantity": 5, "transaction_type": "SALE", "timestamp": "yesterday"}',
    '{"user_id": 1, "product_id": "A-1", "quantity": 5, "transaction_type": "SALE"',
    '[1, 2, 3]',
    None,
    '{"user_id": 1, "product_id": "Caf\\u00e9", "quantity": 2, "transaction_type": "INVENTORY_UPDATE", "timestamp": "2026-01-01T10:00:00-04:00", "extra": 1}',
]


def py_int(x, bits):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        v = x
    elif isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        v = int(x)
    else:
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_time(x):
    if not isinstance(x, str):
        return None
    try:
        d = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
    except ValueError:
        return None
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None) if d.tzinfo else d


def py_decode(value):
    try:
        o = json.loads(value) if value is not None else None
    except ValueError:
        o = None
    if not isinstance(o, dict):
        return (False, None, None, None, None, None)
    def s(k):
        return o.get(k) if isinstance(o.get(k), str) else None

    return (True, py_int(o.get("user_id"), 64), s("product_id"), py_int(o.get("quantity"), 32),
            s("transaction_type"), py_time(o.get("timestamp")))


def raw_frame(spark, values):
    t0 = dt.datetime(2026, 2, 1)
    rows = [(i + 1, t0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["stock_events"])


def test_decode_matches_python(spark):
    got = {r.seq: tuple(r)[1:] for r in ev.decode_events(raw_frame(spark, MESSAGES))
           .select("seq", "parse_ok", "user_id", "product_id", "quantity", "transaction_type",
                   "event_time").collect()}
    for i, m in enumerate(MESSAGES, start=1):
        assert got[i] == py_decode(m), m


def test_reject_reasons(spark):
    v = {r.seq: (r.reject_reason, r.kind) for r in
         ev.prepared_events(raw_frame(spark, MESSAGES)).collect()}
    assert v[1] == (None, "sale")
    assert v[2] == (None, "sale")
    assert v[3] == ("missing_product", None)
    assert v[4] == ("missing_user", None)
    assert v[5] == ("missing_quantity", None)
    assert v[6] == (None, "ignored")
    assert v[9] == ("missing_time", None)
    assert v[10] == ("malformed", None)
    assert v[12] == ("malformed", None)
    assert v[13] == (None, "restock")


def test_ledger_equals_loop(spark):
    rnd = random.Random(7)
    products = [(1, "A", 10), (1, "B", -4), (2, "A", 0)]
    msgs = []
    for _ in range(400):
        u, p, _ = rnd.choice(products + [(1, "UNKNOWN", 0)])
        kind = rnd.choice(["SALE", "SALE", "INVENTORY_UPDATE", "sale"])
        q = rnd.choice([1, 2, 5, 9, -3])
        msgs.append(json.dumps({"user_id": u, "product_id": p, "quantity": q, "transaction_type": kind,
                                "timestamp": "2026-03-01T00:00:00Z"}))
    raw = raw_frame(spark, msgs)
    # every 37th message is delivered twice with the same seq
    raw = raw.unionByName(raw.where(F.col("seq") % 37 == 0))
    cat = spark.createDataFrame(
        [(u, s, f"name {s}", None, None, None, None, c, 5, None, None, None) for u, s, c in products],
        SCHEMAS["products"])
    events = ev.prepared_events(raw)
    got = {r.seq: (r.stock_after, r.floored) for r in ev.stock_ledger(events, cat).collect()}
    # small chunks force the two-level scan across many chunks per product
    chunked = {r.seq: (r.stock_after, r.floored) for r in ev.stock_ledger(events, cat, chunk=7).collect()}
    assert chunked == got
    stock = {(u, s): c for u, s, c in products}
    expected = {}
    for seq, m in enumerate(msgs, start=1):
        o = json.loads(m)
        key = (o["user_id"], o["product_id"])
        if key not in stock or o["transaction_type"] not in ("SALE", "INVENTORY_UPDATE"):
            continue
        s, q = stock[key], o["quantity"]
        if o["transaction_type"] == "SALE":
            floored, s = s - q < 0, max(0, s - q)
        else:
            floored, s = False, s + q
        stock[key] = s
        expected[seq] = (s, floored)
    assert got == expected


def test_exact_quantiles(spark):
    rnd = random.Random(3)
    xs = [rnd.expovariate(0.01) for _ in range(997)] + [5.0] * 300
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    r = ev.exact_quantiles(df, "x", [0.5, 0.95, 0.99], parts=7).collect()[0]
    s = sorted(xs)

    def pct(p):
        k = p * (len(s) - 1)
        lo, hi = int(k // 1), min(int(k // 1) + 1, len(s) - 1)
        return s[lo] + (k - lo) * (s[hi] - s[lo])

    assert r.n == len(xs)
    assert abs(r.q0 - pct(0.5)) < 1e-9 and abs(r.q1 - pct(0.95)) < 1e-9 and abs(r.q2 - pct(0.99)) < 1e-9
    assert r.min == min(xs) and r.max == max(xs)


def test_messages_are_sorted_once_to_find_redeliveries(spark, small_root):
    plan = ev.prepared_events(read_table(spark, small_root, "stock_events"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort [seq") == 1


def test_the_type_of_each_field_is_looked_up_once(spark):
    plan = ev.validate_events(ev.decode_events(raw_frame(spark, MESSAGES)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("schema_of_variant(") + plan.lower().count("schemaofvariant(") <= len(ev.MESSAGE_FIELDS)
