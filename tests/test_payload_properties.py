"""Random payloads (made up for the test) against Python's own JSON reading."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from microlake.functions import with_payload_fields

keys = st.sampled_from(["1", "2", "10", " 7 ", "a", "é"])
numbers = st.one_of(
    st.integers(min_value=-10**6, max_value=10**6),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False).map(lambda x: round(x, 2)),
)
values = st.one_of(
    numbers.map(json.dumps),
    st.just("null"),
    st.sampled_from(['"12.5"', '"x"', "true", "false", "[1]", '{"b": 1}']),
)


@st.composite
def payloads(draw):
    pairs = draw(st.lists(st.tuples(keys, values), max_size=5))
    body = "{" + ", ".join(f"{json.dumps(k)}: {v}" for k, v in pairs) + "}"
    kind = draw(st.sampled_from(["object", "object", "object", "truncated", "array", "null", "padded", "followed", "followed"]))
    if kind == "followed":  # text after the value, made of the characters that could close or extend something
        tail = st.text(alphabet='{}[],:"01ab \\', min_size=1, max_size=8)
        return body + draw(tail | st.sampled_from([',"b":2}', ',"end":0}', ",0]", "],[0", '},{"a":1}', ",{}", '],"b":[1', " // x"]))
    if kind == "truncated":
        return body[: draw(st.integers(min_value=1, max_value=max(1, len(body) - 1)))]
    if kind == "array":
        return "[" + body + "]"
    if kind == "null":
        return None
    if kind == "padded":
        return "  " + body + " "
    return body


def python_reading(payload):
    if payload is None:
        return "null_payload", None
    try:
        obj = json.loads(payload, object_pairs_hook=lambda kv: ("obj", kv))
    except ValueError:
        return "malformed", None
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return "not_object", None
    last = dict(obj[1])
    if any(isinstance(v, (str, bool, list, tuple, dict)) for v in last.values()):
        return "non_numeric_value", None
    if any(v is None for v in last.values()):
        return "null_value", None
    return None, math.fsum(float(v) for v in last.values())


@settings(max_examples=12, deadline=None)
@given(st.lists(payloads(), min_size=50, max_size=200))
def test_payload_reason_and_total_follow_python(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, payload string")
    rows = with_payload_fields(df, reason="reason", total="total").orderBy("i").collect()
    for r, p in zip(rows, batch):
        reason, total = python_reading(p)
        assert r.reason == reason, (p, r.reason, reason)
        if total is None:
            assert r.total is None, p
        else:
            assert math.isclose(r.total, total, rel_tol=1e-9, abs_tol=1e-6), (p, r.total, total)
