"""Document fingerprints that tell which passages two versions do not share.

A text is cut into its paragraphs, long ones into runs of `RUN_WORDS` words, and each piece's hash goes
into three cells of an invertible Bloom lookup sketch.  The sketches of two texts are subtracted:
shared pieces cancel out, and peeling recovers the hashes of the others from cells that hold a
single one.  Where too many differ to be recovered, the pieces are dealt into more and larger
sketches and tried again.  A fingerprint is such a sketch written as text, so stored fingerprints of
versions that differ in few pieces tell which, without the texts.  All of it is built-in Spark
expressions on one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 24
#: Cells of each of a fingerprint's three tables.
FINGERPRINT_WIDTH = 8
#: The same when two texts are compared part by part: first try and retries.
WIDTHS = (4, 16, 64)
#: Pieces of both texts that share one such sketch.
_SHARE = 6
#: Rounds of peeling before a sketch counts as too full.
_ROUNDS = 6


def piece_hashes(text: Column) -> Column:
    """Different hashes of a text's pieces; none for a null or blank text."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?:[^\s]++[^\S\n]*+){{1,{RUN_WORDS}}}+"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(F.rtrim(p))))


def _bits(width: int, table: int) -> tuple[int, int]:
    """The bits of a key that choose its cell in a table: their mask, and the value of the lowest."""
    low = 1 << (13 + 16 * table)
    return (width - 1) * low, low


def _places(width: int, table: int) -> Column:
    """What those bits are for each cell of the table."""
    mask, low = _bits(width, table)
    return F.sequence(*(F.lit(x).cast("bigint") for x in (0, mask, low)))


def _xor(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("bigint"), lambda a, k: a.bitwiseXOR(k))


def _check(key: Column) -> Column:
    """32 bits that tell a single key from a combination of several."""
    return F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF))


def _cells(keys: Column, width: int, table: int) -> Column:
    """For each cell of a table its keys' number, combined keys and combined checks."""
    mask, _ = _bits(width, table)

    def cell(bits: Column) -> Column:
        here = F.filter(keys, lambda k: k.bitwiseAND(F.lit(mask)) == bits)
        return F.struct(F.size(here).alias("n"), _xor(here).alias("key"), _xor(F.transform(here, _check)).alias("check"))

    return F.transform(_places(width, table), cell)


def _sketch(keys: Column, width: int) -> Column:
    return F.concat(*(_cells(keys, width, t) for t in range(3)))


#: Hexadecimal digits of a cell's parts in a fingerprint.
_DIGITS = {"key": 16, "check": 8, "n": 6}


def fingerprint_cells(hashes: Column) -> Column:
    """The smallest sketch of all pieces, which a fingerprint writes down."""
    return _sketch(hashes, FINGERPRINT_WIDTH)


def fingerprint_text(cells: Column) -> Column:
    """A fingerprint's cells as text: each one's combined key, combined check and number of keys, in hex."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(*(F.lpad(F.hex(c[part]), n, "0") for part, n in _DIGITS.items()))), ""))


def fingerprint(hashes: Column) -> Column:
    """The fingerprint of a text, from its piece hashes."""
    return fingerprint_text(fingerprint_cells(hashes))


def _read_cells(text: Column) -> Column:
    def part(cell: Column, name: str) -> Column:
        before = sum(list(_DIGITS.values())[: list(_DIGITS).index(name)])
        return F.conv(F.substring(cell, before + 1, _DIGITS[name]), 16, -10).cast("int" if name == "n" else "bigint").alias(name)

    cells = F.regexp_extract_all(text, F.lit(f".{{{sum(_DIGITS.values())}}}"), F.lit(0))
    return F.transform(cells, lambda c: F.struct(part(c, "n"), part(c, "key"), part(c, "check")))


def _peel(left: Column, right: Column, width: int) -> Column:
    """Keys that only one of two sketches holds (`left`, `right`); null if they are too many to tell.

    Each round takes the keys that stand alone in a cell out of all their cells, which leaves others alone.
    """
    start = F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")))
    places = F.concat(*(F.transform(_places(width, t), lambda bits: F.struct(F.lit(_bits(width, t)[0]).alias("mask"), bits.alias("bits"))) for t in range(3)))
    none = F.array().cast("array<struct<n:int,key:bigint,check:bigint>>")

    def without(cells: Column, found: Column) -> Column:
        take = lambda c, one: F.struct((c["n"] - one["n"]).alias("n"), c["key"].bitwiseXOR(one["key"]).alias("key"), c["check"].bitwiseXOR(one["check"]).alias("check"))
        return F.zip_with(cells, places, lambda cell, place: F.aggregate(
            found, cell, lambda c, one: F.when(one["key"].bitwiseAND(place["mask"]) == place["bits"], take(c, one)).otherwise(c)))

    def peel(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["key"]))))
        # a lambda's parameter holds the lone keys, so that they are found once
        return F.element_at(F.transform(F.array(alone), lambda found: F.when(F.size(found) == 0, state).otherwise(
            F.struct(without(state["cells"], found).alias("cells"), F.concat(state["found"], found).alias("found")))), 1)

    side = lambda found, n: F.transform(F.filter(found, lambda c: c["n"] == n), lambda c: c["key"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), F.struct(start.alias("cells"), none.alias("found")), peel, lambda s: F.when(
        F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["check"] == 0)), F.struct(side(s["found"], 1).alias("left"), side(s["found"], -1).alias("right"))))


def fingerprint_difference(left: Column, right: Column) -> Column:
    """Hashes of the pieces that only one of two fingerprinted texts has (`left`, `right`).

    Null where the texts differ in more pieces than fingerprints can tell, about 20, or where one is null.
    """
    return _peel(_read_cells(left), _read_cells(right), FINGERPRINT_WIDTH)


def difference(left: Column, right: Column) -> Column:
    """Hashes of the pieces that only one of two texts has (`left`, `right`), from their arrays of piece hashes.

    The pieces are dealt by their last bits into as many sketches as keep each lightly filled.  One
    that cannot be peeled is built again with larger tables, and at last compared piece by piece.
    """
    bits = F.greatest(F.lit(0), F.ceil(F.log2((F.size(left) + F.size(right) + 1) / F.lit(_SHARE)))).cast("int")
    exact = lambda a, b: F.struct(F.array_except(a, b).alias("left"), F.array_except(b, a).alias("right"))
    peeled = lambda p: F.coalesce(*(_peel(_sketch(p["left"], w), _sketch(p["right"], w), w) for w in WIDTHS), exact(p["left"], p["right"]))

    def deal(p: Column, low: Column, bits: Column) -> Column:
        """Both sides' keys by the `bits` bits from `low` on."""
        step = F.call_function("shiftleft", F.lit(1).cast("bigint"), low)
        last = F.call_function("shiftleft", F.lit(1).cast("bigint"), low + bits) - step
        own = lambda side, last, s: F.filter(p[side], lambda k: k.bitwiseAND(last) == s).alias(side)
        return F.flatten(F.transform(F.array(F.struct(last.alias("last"), step.alias("step"))), lambda r: F.transform(
            F.sequence(F.lit(0).cast("bigint"), r["last"], r["step"]), lambda s: F.struct(own("left", r["last"], s), own("right", r["last"], s)))))

    # dealt in two steps, as each step reads all its keys once for every part
    half = F.floor(bits / 2).cast("int")
    coarse = deal(F.struct(left.alias("left"), right.alias("right")), F.lit(0), half)
    parts = F.flatten(F.transform(coarse, lambda p: F.transform(deal(p, half, bits - half), peeled)))
    side = lambda parts, name: F.flatten(F.transform(parts, lambda p: p[name])).alias(name)
    return F.element_at(F.transform(F.array(parts), lambda p: F.struct(side(p, "left"), side(p, "right"))), 1)


def likeness(left: Column, right: Column, cells: tuple[Column, Column] | None = None) -> Column:
    """Share of all different pieces that two texts have in common, from their piece hashes.

    The `cells` of their fingerprints are compared first, and the hashes only where those are too full to tell.
    Two texts without pieces are alike (1); one with and one without are not (0).
    """
    def share(d: Column) -> Column:
        every = F.size(left) + F.size(d["right"])
        return F.when(every == 0, 1.0).otherwise((F.size(left) - F.size(d["left"])) / every)

    found = difference(left, right)
    if cells:
        found = F.coalesce(_peel(*cells, FINGERPRINT_WIDTH), found)
    return F.element_at(F.transform(F.array(found), share), 1)
