"""Order payload queries against a brute-force Python reading of the same messages."""

import json
import math
from collections import defaultdict

import pytest

from microlake.plans import orders
from tests.helpers import assert_same_rows, spark_rows


def _read(payload):
    """(reason, entries) of a payload read with Python's json module."""
    if payload is None:
        return "null_payload", None
    try:
        pairs = json.loads(payload, object_pairs_hook=lambda kv: ("obj", kv))
    except ValueError:
        return "malformed", None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return "not_object", None
    last = {}
    for k, v in pairs[1]:
        last.pop(k, None)
        last[k] = v
    if any(isinstance(v, (str, bool, list, tuple, dict)) for v in last.values()):
        return "non_numeric_value", None
    if any(v is None for v in last.values()):
        return "null_value", last
    return None, last


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(request, spark, data_dir):
    path = f"{data_dir}/{request.param}"
    rows = spark.read.parquet(f"{path}/order_payloads.parquet").collect()
    return path, rows


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r.message_id, r)
    return list(seen.values())


def _total(entries):
    return math.fsum(float(v) for v in entries.values())


def test_order_totals(spark, messages):
    path, rows = messages
    want = []
    for r in rows:
        reason, entries = _read(r.payload)
        total = _total(entries) if reason is None else None
        msg = None if total is None else f"Total order value is: {total:.2f}"
        want.append((r.message_id, r.basket_id, total, msg))
    got = spark_rows(orders.order_totals(spark, path))
    assert_same_rows([g[:3] for g in got], [w[:3] for w in want])
    # Messages can differ only where the float sum order lands on a rounding tie.
    mismatched = sum(1 for g, w in zip(sorted(got, key=str), sorted(want, key=str)) if g[3] != w[3])
    assert mismatched <= len(want) * 0.001


def test_parse_payload_map(spark, messages):
    path, rows = messages
    want = []
    for r in _distinct(rows):
        reason, entries = _read(r.payload)
        if reason in (None, "null_value"):
            want += [(r.message_id, k, None if v is None else float(v)) for k, v in entries.items()]
    assert_same_rows(spark_rows(orders.parse_payload_map(spark, path)), want)


def test_quarantine(spark, messages):
    path, rows = messages
    want = []
    for r in _distinct(rows):
        reason, _ = _read(r.payload)
        if reason is not None:
            want.append((r.message_id, r.basket_id, reason))
    assert_same_rows(spark_rows(orders.quarantine_bad_payloads(spark, path)), want)


def test_basket_and_daily_totals(spark, messages):
    path, rows = messages
    per_basket = defaultdict(lambda: [0, 0, 0.0])
    per_day = defaultdict(lambda: [0, 0, 0.0])
    for r in _distinct(rows):
        reason, entries = _read(r.payload)
        for acc in (per_basket[r.basket_id], per_day[r.created_at.date().isoformat()]):
            acc[0] += 1
            if reason is None:
                acc[1] += 1
                acc[2] += _total(entries)
    assert_same_rows(spark_rows(orders.basket_totals(spark, path)), [(k, *v) for k, v in per_basket.items()])
    assert_same_rows(spark_rows(orders.daily_order_value(spark, path)), [(k, *v) for k, v in per_day.items()])


def test_amount_quantiles_within_rank_error(spark, messages):
    path, rows = messages
    amounts = sorted(
        float(v)
        for r in _distinct(rows)
        for reason, entries in [_read(r.payload)]
        if reason in (None, "null_value")
        for v in entries.values()
        if v is not None
    )
    n = len(amounts)
    for q, amount in orders.order_amount_quantiles(spark, path).collect():
        ranks = [i for i, a in enumerate(amounts, start=1) if a == amount]
        assert ranks, amount
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
