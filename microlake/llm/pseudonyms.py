"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, IBANs, phone numbers, social security numbers, IPv4 addresses, dates, e-mail
names and long hexadecimal secrets are found by one pattern, validated, and permuted within their own
format by a keyed Feistel network.  A permutation gives equal values equal pseudonyms in every
document and never maps two values to one.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_HEX = r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
_IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4})(?![\w/-])"
_PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
_INTERNATIONAL = r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w)"
_SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
#: A card number's usual groups, and a last short one that may be part of it or a number of its own.
_GROUPED = "|".join(rf"(?:\d{{4}}(?:{s}\d{{4}}){{3}}|\d{{4}}{s}\d{{6}}{s}\d{{4,5}})(?:{s}\d{{1,3}}(?![ ./-]?\d))?" for s in " -")
_CARD = rf"(?<![\w.-])(?:{_GROUPED}|\d{{13,19}}|\d(?:[ -]?\d){{12,18}})(?![\w]|[.-]\d)"
#: Numbers of digits of an account, the most usual first.
_ACCOUNT_LENGTHS = (16, 15, 19, 18, 17, 14, 13)
#: Length of the IBANs of each country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs in capitals, unbroken or in groups of four."""
    def rest(n: int) -> str:
        groups = rf"(?: [0-9A-Z]{{4}}){{{(n - 4) // 4}}}" + (rf" [0-9A-Z]{{{n % 4}}}" if n % 4 else "")
        return rf"(?:{'|'.join(IBAN_COUNTRIES[n].split())})\d\d(?:[0-9A-Z]{{{n - 4}}}|{groups})"

    return rf"(?<![0-9A-Za-z])(?=[A-Z][A-Z]\d\d)(?:{'|'.join(map(rest, IBAN_COUNTRIES))})(?![0-9A-Za-z])"


_IBAN = _iban_pattern()
#: The kinds that start with a digit, "+" or "(".
_NUMBERS = "|".join((_IP, _DATE, _SOCIAL, _PHONE, _INTERNATIONAL, _CARD))
#: Everything that may be personal; each match is then judged by the first of its kinds.  None starts inside a word or
#: number: that and the first character are looked at before the kinds, so that most places in a text take one step.
PERSONAL = rf"(?<![0-9A-Za-z])(?:{_EMAIL}|{_HEX}|{_IBAN}|(?=[0-9+(])(?:{_NUMBERS}))"
#: Every text with a personal value matches this quick test.
_SUSPECT = "[0-9@]|[a-f]{32}|[A-F]{32}"
_ROUNDS = 8
#: Dates are permuted among the days from 1900-01-01 to 2099-12-31.
_DAYS = 73_049
#: Permutations after which a day of the same notation is found; fewer than one in 10^14 dates would need more.
_LONGEST_WALK = 200


def _once(value: Column, then) -> Column:
    """then(value), with `value` worked out a single time."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _permuted(text: Column, base: int, key: str, kind: str) -> Column:
    """A Feistel permutation of the strings of this length over the first `base` digits (at most 36)."""
    longest = {10: 18, 16: 14, 36: 11}[base]

    def number(t: Column) -> Column:
        return F.when(F.length(t) == 0, F.lit(0).cast("bigint")).otherwise(F.conv(t, base, 10).cast("bigint"))

    def chunk(c: Column, position: Column) -> Column:
        size = F.length(c)
        low = F.floor(size / 2).cast("int")
        halves = F.struct(number(F.substring(c, F.lit(1), low)).alias("a"), number(F.substring(c, low + 1, size)).alias("b"))

        def swap(s: Column, i: Column) -> Column:
            mixed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), size, position, i, s["b"]), 256)
            modulus = F.pow(F.lit(float(base)), F.when(i % 2 == 0, low).otherwise(size - low)).cast("bigint")
            new = F.pmod(s["a"] + F.pmod(F.conv(F.substring(mixed, 1, 15), 16, 10).cast("bigint"), modulus), modulus)
            return F.struct(s["b"].alias("a"), new.alias("b"))

        digits = lambda n, width: F.lpad(F.lower(F.conv(n.cast("string"), 10, base)), width, "0")
        rounds = F.sequence(F.lit(0), F.lit(_ROUNDS - 1))
        return F.aggregate(rounds, halves, swap, lambda s: F.concat(F.when(low > 0, digits(s["a"], low)).otherwise(""), digits(s["b"], size - low)))

    chunks = F.regexp_extract_all(text, F.lit(f".{{1,{longest}}}"), F.lit(0))
    return F.array_join(F.transform(chunks, chunk), "")


def _refilled(form: Column, characters: Column, kind: str) -> Column:
    """`form` with its characters of the class `kind` replaced, in order, by those of `characters`."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def add(s: Column, c: Column) -> Column:
        taken = c.rlike(kind)
        return F.struct(
            F.concat(s["out"], F.when(taken, F.substring(characters, s["next"], F.lit(1))).otherwise(c)).alias("out"), (s["next"] + taken.cast("int")).alias("next"))

    return F.aggregate(F.split(form, ""), start, add, lambda s: s["out"])


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes `payload` plus it pass the Luhn test."""
    digits = F.transform(F.split(F.reverse(payload), ""), lambda c, i: _once(c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.pmod(-F.aggregate(digits, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string")


def _has_check_digit(digits: Column) -> Column:
    return luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))


def _account(match: Column, key: str) -> Column:
    """Another account number.  Groups after a number whose check digit is valid are not part of it and stay."""
    def replaced(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        checked = _once(_permuted(payload, 10, key, "card"), lambda p: F.concat(p, luhn_digit(p)))
        return F.when(_has_check_digit(digits), checked).otherwise(_permuted_invalid(digits, key))

    whole_groups = F.array(*(F.regexp_extract(match, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in _ACCOUNT_LENGTHS))
    valid = F.filter(F.array_remove(whole_groups, ""), lambda c: _has_check_digit(F.regexp_replace(c, r"\D", "")))
    return _once(F.coalesce(F.get(valid, F.lit(0)), match), lambda number: F.concat(
        _refilled(number, _once(F.regexp_replace(number, r"\D", ""), replaced), r"\d"), F.substring(match, F.length(number) + 1, F.length(match))))


def _permuted_invalid(digits: Column, key: str) -> Column:
    """An account number without a valid check digit keeps having none, so it meets no pseudonym of a card."""
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    off = F.pmod(F.right(digits, F.lit(1)).cast("int") - luhn_digit(payload).cast("int"), F.lit(10))
    return _once(_permuted(payload, 10, key, "account"), lambda p: F.concat(p, F.pmod(luhn_digit(p).cast("int") + off, F.lit(10)).cast("string")))


def _address(match: Column, key: str) -> Column:
    eight = F.array_join(F.transform(F.split(match, r"\."), lambda o: F.lpad(F.conv(o, 10, 16), 2, "0")), "")
    return _once(_permuted(F.lower(eight), 16, key, "ip"), lambda h: F.concat_ws(".", *(F.conv(F.substring(h, i, 2), 16, 10) for i in (1, 3, 5, 7))))


def _date(match: Column, key: str) -> Column:
    """Another day in the same notation; what is no date of the 20th or 21st century stays.

    Only one order of day and month fits 27/12/2001, both fit 03/05/2001.  Each of these cases, padded or
    not, is permuted among the dates written like it, so that no two dates get the same pseudonym.
    """
    parts = F.split(match, "[/.-]")
    first, second = F.get(parts, 0), F.get(parts, 1)
    iso = F.length(first) == 4
    day_first = F.try_to_date(F.concat_ws("-", F.get(parts, 2), second, first), "yyyy-M-d")
    month_first = F.try_to_date(F.concat_ws("-", F.get(parts, 2), first, second), "yyyy-M-d")
    padded = (F.length(first) == 2) & (F.length(second) == 2)
    half_padded = ~padded & (first.startswith("0") | second.startswith("0"))
    start = F.lit("1900-01-01").cast("date")

    def written(facts: Column) -> Column:
        early = F.dayofmonth(facts["day"]) <= 12

        def fits(n: Column) -> Column:
            day = F.date_add(start, n)
            short = (F.dayofmonth(day) < 10).cast("int") + (F.month(day) < 10).cast("int")
            alike = facts["padded"] | F.when(facts["half_padded"], short == 2).otherwise(short > 0)
            return (n < _DAYS) & (facts["iso"] | (((F.dayofmonth(day) <= 12) == early) & alike))

        other = lambda n: _permuted(F.lpad(n.cast("string"), 5, "0"), 10, key, "date").cast("int")
        walk = lambda n, _: F.when(fits(n), n).otherwise(other(n))
        found = F.aggregate(F.sequence(F.lit(1), F.lit(_LONGEST_WALK)), other(F.datediff(facts["day"], start)), walk, lambda n: F.date_add(start, n))

        def text(day: Column) -> Column:
            field = lambda number, like: F.when(F.length(like) == 2, F.lpad(number.cast("string"), 2, "0")).otherwise(number.cast("string"))
            plain = lambda number, like: F.when(facts["padded"] | facts["half_padded"], field(number, like)).otherwise(number.cast("string"))
            d, m = F.dayofmonth(day), F.month(day)
            a, b = F.when(facts["day_first"], d).otherwise(m), F.when(facts["day_first"], m).otherwise(d)
            point = F.when(match.contains("/"), "/").otherwise(".")
            return F.when(facts["iso"], F.date_format(day, "yyyy-MM-dd")).otherwise(F.concat(plain(a, first), point, plain(b, second), point, F.year(day).cast("string")))

        return F.when(F.year(facts["day"]).between(1900, 2099), _once(found, text)).otherwise(match)

    day = F.when(iso, F.try_to_date(match, "yyyy-MM-dd")).otherwise(F.coalesce(day_first, month_first))
    facts = F.struct(
        day.alias("day"), iso.alias("iso"), day_first.isNotNull().alias("day_first"), padded.alias("padded"), half_padded.alias("half_padded"))
    return _once(facts, written)


def iban_check(country: Column, account: Column) -> Column:
    """The two check digits of an IBAN."""
    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike(r"\d"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.lpad((98 - F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)).cast("string"), 2, "0")


def _iban(match: Column, key: str) -> Column:
    """Another account of the same country and bank letters; without valid check digits, only a card number in it is replaced."""
    country, rest = F.left(match, F.lit(2)), F.substring(match, F.lit(5), F.length(match))
    valid = iban_check(country, F.replace(rest, F.lit(" "))) == F.substring(match, 3, 2)
    other = _refilled(rest, _permuted(F.regexp_replace(rest, r"\D", ""), 10, key, "iban"), r"\d")
    number = F.ltrim(rest)
    inside = F.concat(F.left(match, F.lit(5)), _account(number, key))
    return F.when(valid, _once(other, lambda o: F.concat(country, iban_check(country, F.replace(o, F.lit(" "))), o))).when(
        rest.startswith(" ") & number.rlike(f"^(?:{_CARD})$"), inside).otherwise(match)


def _email(match: Column, key: str) -> Column:
    """Another name at the same domain; its points and dashes stay where they are."""
    name = F.substring_index(match, "@", 1)
    letters = F.regexp_replace(F.lower(name), "[^0-9a-z]", "")
    return F.concat(_refilled(name, _permuted(letters, 36, key, "email"), "[0-9A-Za-z]"), F.lit("@"), F.substring_index(match, "@", -1))


def _telephone(match: Column, key: str) -> Column:
    """Another number of the same country."""
    country = F.regexp_extract(match, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    rest = F.substring(match, F.length(country) + 1, F.length(match))
    return F.concat(country, _refilled(rest, _permuted(F.regexp_replace(rest, r"\D", ""), 10, key, "phone"), r"\d"))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one value found by `PERSONAL`."""
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    hexadecimal = _permuted(F.lower(match), 16, key, "hex")
    return (
        F.when(match.contains("@"), _email(match, key))
        .when(whole(_HEX), F.when(match == F.upper(match), F.upper(hexadecimal)).otherwise(hexadecimal))
        .when(whole(_IBAN), _iban(match, key))
        .when(whole(_IP), _address(match, key)).when(whole(_DATE), _date(match, key))
        .when(whole(_SOCIAL), _refilled(match, _permuted(F.regexp_replace(match, "-", ""), 10, key, "social"), r"\d"))
        .when(whole(_PHONE) | whole(_INTERNATIONAL), _telephone(match, key)).otherwise(_account(match, key))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """`text` with all personal values replaced; null stays null, and so does every other character.

    `key` is a secret: who has it can link pseudonyms to values by trying them.
    """
    gaps, found = F.split(text, PERSONAL, -1), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    pieces = F.zip_with(gaps, F.transform(found, lambda m: pseudonym(m, key)), lambda g, p: F.concat(g, F.coalesce(p, F.lit(""))))
    return F.when(text.rlike(r"[0-9@]"), F.array_join(pieces, "")).otherwise(text)


def personal_values(text: Column) -> Column:
    """All values in `text` that `pseudonymized` looks at; none for a null text."""
    return F.when(text.rlike(_SUSPECT), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).otherwise(F.array())
