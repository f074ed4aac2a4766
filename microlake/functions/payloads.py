"""Order payloads: JSON objects that map order ids to amounts.

A payload is *qualifying* when it is a JSON object whose values are numbers or
JSON null, and *valid* when every value is a number.  When a key repeats, its
last value counts, as a JSON object read into a dictionary would behave, and
the rules apply to those final values.  The object is read once as
``map<string,variant>``, which keeps every occurrence with its JSON type (so a
quoted number is told apart from a number); everything is plain Spark SQL and
runs inside the JVM with no Python worker.

:func:`with_payload_fields` parses each payload once and derives every output
from that parse; the column functions below are conveniences for single
outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a payload is set aside, in the order they are checked.
REASONS = ("null_payload", "malformed", "not_object", "non_numeric_value", "null_value")

# JSON as the standard has it: Spark's reader allows more unless told otherwise.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# An object of short plain keys and decimal amounts without exponents, each member followed by the next or by the end.
_PLAIN = r'^\{(?:"[A-Za-z0-9_ .-]*+": ?(?:0|-?[1-9][0-9]{0,14}+)(?:\.[0-9]{1,15}+)?+(?:, ?(?=")|(?=\}\z)))*+\}\z'

_TMP = ("_pl_plain", "_pl_num", "_pl_typed", "_pl_text")

# Variant type names of JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _value_kind(v: Column) -> Column:
    """``number``, ``null`` or ``other`` for one JSON value held as a variant."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def _last_wins(entries: Column, keys: Column) -> Column:
    """Keep the last occurrence of every key; a single size check when keys are distinct."""
    dedup = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(dedup)


def _strict(payload: Column) -> Column:
    """The payload if it is exactly one JSON value by the strict grammar, else NULL.

    Spark's reader ignores what follows the first value, so the payload is read as a member of an object and
    as an element of an array, which must keep their two members each.  Text after the value closes one
    kind of bracket early or adds a member, and what passes in an object cannot pass in an array."""
    member = F.concat(F.lit('{"payload":'), payload, F.lit(',"end":0}'))
    element = F.concat(F.lit("["), payload, F.lit(",0]"))
    alone = (F.size(F.from_json(member, "map<string,string>", _STRICT)) == 2) & (F.size(F.from_json(element, "array<string>", _STRICT)) == 2)
    return F.when(alone, payload)


def _object_shaped(text: Column) -> Column:
    # The lenient JSON reader ignores text after the first value, so an object
    # must also end with its closing brace.
    return text.startswith("{") & text.endswith("}")


def _plain_entries(p: Column) -> Column:
    """``key, value`` of every member of a plain object of amounts, else NULL.

    Such text is valid as it stands and splits at its commas and colons.  The JSON reader remembers every key
    it meets, which costs far more than the reading when each payload brings new order ids."""
    members = F.split(F.when(p != "{}", p), ",")
    entries = F.transform(
        F.coalesce(members, F.array().cast("array<string>")),
        lambda m: F.struct(
            F.split_part(m, F.lit('"'), F.lit(2)).alias("key"),
            F.rtrim(F.split_part(m, F.lit(":"), F.lit(2)), F.lit("}")).try_cast("double").alias("value"),
        ),
    )
    return F.when(p.rlike(_PLAIN), entries)


def _parsed(p: Column, plain: Column) -> dict[str, Column]:
    """The parses a payload's outputs are derived from, next to its ``plain`` entries.

    Most payloads are plain objects of amounts and need no JSON reader.  Most others
    read directly as ``map<string,double>`` (every value a number or
    null).  Only objects for which that fails are read again as
    ``map<string,variant>``, which keeps each value's JSON type: the final value of
    every key (``key, kind, value``) then decides, so a string that a later repeat
    of its key overrides does not count."""
    text = F.trim(p, F.lit(" \t\r\n"))
    num = F.when(plain.isNull(), F.from_json(p, "map<string,double>", _STRICT))
    typed_all = F.transform(
        F.map_entries(F.from_json(p, "map<string,variant>")),
        lambda e: F.struct(
            e["key"].alias("key"),
            _value_kind(e["value"]).alias("kind"),
            F.try_variant_get(e["value"], "$", "double").alias("value"),
        ),
    )
    typed = F.when(
        plain.isNull() & num.isNull() & _object_shaped(text),
        _last_wins(typed_all, F.transform(typed_all, lambda e: e["key"])),
    )
    return {"_pl_num": num, "_pl_typed": typed, "_pl_text": text}


def _entries_of(num: Column, typed: Column) -> Column:
    """``key, value`` of the final value of every key, or NULL when not an object."""
    from_num = _last_wins(F.map_entries(num), F.map_keys(num))
    from_typed = F.transform(
        typed,
        lambda e: F.struct(
            e["key"].alias("key"), F.when(e["kind"] == "number", e["value"]).alias("value")
        ),
    )
    return F.when(num.isNotNull(), from_num).otherwise(from_typed)


def _reason(p: Column, plain: Column, num: Column, typed: Column, text: Column) -> Column:
    """Reason from the final value of every key; the full JSON validity check only
    runs for payloads that did not read as an object (CASE branches are lazy)."""
    numeric_object = num.isNotNull() & _object_shaped(text)
    return (
        F.when(plain.isNotNull(), F.lit(None).cast("string"))
        .when(p.isNull(), F.lit("null_payload"))
        .when(_strict(p).isNull(), F.lit("malformed"))
        .when(
            numeric_object,
            F.when(F.exists(_entries_of(num, typed), lambda e: e["value"].isNull()), F.lit("null_value")),
        )
        .when(
            typed.isNotNull(),
            F.when(F.exists(typed, lambda e: e["kind"] == "other"), F.lit("non_numeric_value")).when(
                F.exists(typed, lambda e: e["kind"] == "null"), F.lit("null_value")
            ),
        )
        .when(~text.startswith("{"), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def _entries(plain: Column, num: Column, typed: Column, text: Column) -> Column:
    """Entries of a qualifying payload (final values all numbers or null)."""
    qualifies = _strict(text).isNotNull() & (
        (num.isNotNull() & _object_shaped(text)) | (typed.isNotNull() & ~F.exists(typed, lambda e: e["kind"] == "other"))
    )
    return F.when(plain.isNotNull(), _last_wins(plain, F.transform(plain, lambda e: e["key"]))).when(qualifies, _entries_of(num, typed))


def _sum(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0.0).cast("double"), lambda acc, e: acc + e["value"])


def with_payload_fields(
    df: DataFrame,
    payload: str = "payload",
    reason: str | None = "reason",
    entries: str | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add the requested payload outputs, parsing each payload once.

    ``reason``: why the payload is not valid (NULL when valid); ``entries``:
    ``array<struct<key, value>>`` of a qualifying payload, one per distinct key;
    ``total``: sum of a valid payload's amounts from 0 (``{}`` totals 0).
    """
    p = F.col(payload)
    plain, num, typed, text = (F.col(c) for c in _TMP)
    staged = df.withColumn("_pl_plain", _plain_entries(p)).withColumns(_parsed(p, plain))
    staged = staged.withColumns(
        {
            "_pl_reason": _reason(p, plain, num, typed, text),
            "_pl_entries": _entries(plain, num, typed, text),
        }
    )
    outputs = {}
    if reason:
        outputs[reason] = F.col("_pl_reason")
    if entries:
        outputs[entries] = F.col("_pl_entries")
    if total:
        outputs[total] = F.when(F.col("_pl_reason").isNull(), _sum(F.col("_pl_entries")))
    return staged.withColumns(outputs).drop(*_TMP, "_pl_reason", "_pl_entries")


def payload_reason(c: Column | str) -> Column:
    """Why a payload is not valid, or NULL when it is: ``null_payload``,
    ``malformed`` (not JSON), ``not_object`` (JSON but not an object),
    ``non_numeric_value`` (a string, boolean, object or array value, quoted
    numbers included) and ``null_value``, first that applies."""
    p = _col(c)
    plain = _plain_entries(p)
    return _reason(p, plain, *_parsed(p, plain).values())


def payload_entries(c: Column | str) -> Column:
    """Entries of a qualifying payload, last value per key; NULL otherwise."""
    p = _col(c)
    plain = _plain_entries(p)
    return _entries(plain, *_parsed(p, plain).values())


def payload_total(c: Column | str) -> Column:
    """Sum of a valid payload's amounts from 0; NULL unless the payload is valid."""
    return F.when(payload_reason(c).isNull(), _sum(payload_entries(c)))
