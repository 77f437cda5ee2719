"""Format-preserving pseudonyms for personal values in text, in native SQL.

Every value found is replaced by another of the same format through a keyed
Feistel network, a permutation of the values of that format: equal values get
equal pseudonyms in every document, different ones stay different, and no
table of values is kept.  Card numbers keep a valid check digit, dates stay
dates and network addresses stay addresses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 3  # each turn changes both halves

# What each kind of value looks like, as Java regular expressions.
EMAIL = r"(?<![\w.%+\-\p{L}])[\w.%+\-\p{L}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++"
PHONE = r"\+\d{1,3}[ .\-]?\(?\d{1,4}\)?(?:[ .\-]?\d{2,4}){2,4}(?!\d)"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<![\d\-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!-?\d)"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
CARD = r"(?<![\d+\p{L}])(?:\d{13,19}|\d{4}([ \-])\d{4}\1\d{4}\1\d{4}|\d{4}([ \-])\d{6}\2\d{5})(?!\d)"
ANY = "|".join([EMAIL, PHONE, ADDRESS, DATE, SECRET, CARD])
# A quick look for texts that may hold any of them.
HINT = r"@|\+\d|\d[\d. \-]{6}|[0-9A-Fa-f]{32}"

# Alphabets within which a character may change.
DIGITS = "0123456789"
LETTERS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâäçèéêëíîïñóôöùúûüß"]
HEX = ["0123456789abcdef", "0123456789ABCDEF"]

_DAYS = (189, 773)  # 189 * 773 = 146,097 days: the 400 years from 1800 to 2199
_FIRST_DAY = "1800-01-01"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _noise(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random whole number from 0 to 2^60 - 1."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.left(digest, F.lit(15)), 16, 10).cast("bigint")


def permuted_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to high * low - 1."""
    pair = F.struct(F.floor(value / low).cast("bigint").alias("h"), F.pmod(value.cast("bigint"), F.lit(low).cast("bigint")).alias("x"))

    def turned(pair: Column, turn: int) -> Column:
        pair = _named(pair, lambda p: F.struct(
            F.pmod(p["h"] + _noise(key, F.lit(f"h{turn}"), p["x"]), F.lit(high)).alias("h"), p["x"].alias("x")))
        return _named(pair, lambda p: F.struct(
            p["h"].alias("h"), F.pmod(p["x"] + _noise(key, F.lit(f"x{turn}"), p["h"]), F.lit(low)).alias("x")))

    for turn in range(TURNS):
        pair = turned(pair, turn)
    return _named(pair, lambda p: p["h"] * low + p["x"])


def _moved(half: Column, other: Column, key: str, turn: str, alphabets: list[str]) -> Column:
    """Shift each character of a half within its alphabet by noise drawn from the other half."""

    def move(c: Column, i: Column) -> Column:
        out = F
        for a in alphabets:
            at = F.call_function("locate", c, F.lit(a))
            out = out.when((at > 0) & (c != ""), F.substr(F.lit(a), (F.pmod(at - 1 + _noise(key, F.lit(turn), i, other),
                                                              F.lit(len(a))) + 1).cast("int"), F.lit(1)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(half, ""), move), "")


def permuted_text(value: Column, alphabets: list[str], key: str) -> Column:
    """A keyed permutation of the texts of one shape.

    Characters of the alphabets change within their alphabet; others stay.
    """
    middle = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.left(value, middle).alias("a"), F.substr(value, middle + 1).alias("b"))

    def turned(pair: Column, turn: int) -> Column:
        pair = _named(pair, lambda p: F.struct(
            _moved(p["a"], p["b"], key, f"a{turn}", alphabets).alias("a"), p["b"].alias("b")))
        return _named(pair, lambda p: F.struct(
            p["a"].alias("a"), _moved(p["b"], p["a"], key, f"b{turn}", alphabets).alias("b")))

    for turn in range(TURNS):
        pair = turned(pair, turn)
    return _named(pair, lambda p: F.concat(p["a"], p["b"]))


def luhn_sum(digits: Column) -> Column:
    """Check sum of a digit string whose last digit is the check digit."""
    figures = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") / 5) + F.pmod(d.cast("int") * 2, F.lit(10))))
    return F.aggregate(figures, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    """Permute all digits but the last, then set the check digit anew."""
    body = permuted_text(F.left(value, F.length(value) - 1), [DIGITS], key)
    return _named(body, lambda b: F.concat(b, F.pmod(
        -luhn_sum(F.concat(F.regexp_replace(b, r"\D", ""), F.lit("0"))), F.lit(10)).cast("string")))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda a, o: a * 256 + o.cast("bigint"))
    return _named(permuted_number(number, 1 << 16, 1 << 16, key), lambda n: F.concat_ws(
        ".", *(F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0))))


def _date(value: Column, key: str) -> Column:
    day = F.try_to_date(value, "yyyy-MM-dd")
    moved = permuted_number(F.datediff(day, F.lit(_FIRST_DAY)), *_DAYS, key)
    return F.when(day.isNull(), value).otherwise(
        F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), moved.cast("int")), "yyyy-MM-dd"))


def _email(value: Column, key: str) -> Column:
    return F.concat(permuted_text(F.substring_index(value, "@", 1), [DIGITS, *LETTERS], key), F.lit("@"),
                    F.substring_index(value, "@", -1))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    return F.concat(country, permuted_text(F.substr(value, F.length(country) + 1), [DIGITS], key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; numbers that fail their check stay as they are."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    valid_card = F.pmod(luhn_sum(F.regexp_replace(value, r"\D", "")), F.lit(10)) == 0
    return (F.when(F.contains(value, F.lit("@")), _email(value, key))
            .when(F.startswith(value, F.lit("+")), _phone(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(CARD), F.when(valid_card, _card(value, key)).otherwise(value))
            .otherwise(permuted_text(value, HEX, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace personal values in ``text``; rows and other columns stay.

    Found are e-mail addresses (the part before the @ changes), telephone
    numbers with a country code (which stays), IPv4 addresses, ISO dates from
    1800 to 2199, payment card numbers with a valid check digit and
    hexadecimal secrets of 32 to 64 digits.  Null texts stay null.  ``count``
    names an optional column for the number of values changed.
    """
    value = F.col(text)
    found = F.regexp_extract_all(value, F.lit(ANY), F.lit(0))
    between = F.split(value, ANY, -1)
    whole = F.array_join(F.transform(between, lambda s, i: F.concat(
        s, F.coalesce(F.get(F.col("_replaced"), i), F.lit("")))), "")
    out = (docs.withColumn("_found", F.when(value.rlike(HINT), F.when(value.rlike(ANY), found)))
           .withColumn("_replaced", F.transform("_found", lambda v: pseudonym(v, key))))
    result = F.when(F.col("_found").isNull(), value).otherwise(whole)
    if count:
        changed = F.size(F.filter(F.arrays_zip("_found", "_replaced"), lambda p: p["_found"] != p["_replaced"]))
        out = out.withColumn(count, F.when(F.col("_found").isNull(), 0).otherwise(changed).cast("bigint"))
    return out.withColumn(text, result).drop("_found", "_replaced")
