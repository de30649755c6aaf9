"""Replacing personal numbers, dates and addresses in texts by keyed pseudonyms of the same form.

Each value is checked first (a card by its check digit, a date by the calendar)
and then permuted within all values of its form by a Feistel network. The
same value gets the same pseudonym in every document, and two values never
share one. Everything is built-in column functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.tables import read_table

FEISTEL_ROUNDS = 8

CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?![\w-])"
PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|(?<![\w.-])\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
DATE = r"(?<![\w-])(?:19|20)\d{2}([-/.])\d{2}\1\d{2}(?![\w-])"
EMAIL = r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+"
#: Every form in one pattern; the date's group is the first and only one.
ANY = "|".join([EMAIL, DATE, PHONE, SOCIAL, ADDRESS, CARD])

#: Dates are permuted among these days from 1900-01-01 on: 250 times 292, up to 2099-11-13.
FIRST_DAY, DAY_HIGH, DAY_LOW = "1900-01-01", 250, 292


def keyed_hash(key: str, *parts: Column) -> Column:
    """Hexadecimal digits that only a holder of ``key`` can compute for ``parts``."""
    secret = F.sha2(F.lit(key).cast("binary"), 256)  # of fixed length, so that key and parts can't be mistaken
    return F.sha2(F.concat_ws(":", secret, *(p.cast("string") for p in parts)).cast("binary"), 256)


def permute(high: Column, low: Column, highs: Column | int, lows: Column | int, key: str, form: str) -> Column:
    """A keyed permutation of the pairs ``high`` < ``highs``, ``low`` < ``lows``, as a struct of both."""
    highs, lows = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (highs, lows))

    def shift(i: Column, half: Column) -> Column:
        return F.conv(F.left(keyed_hash(key, F.lit(form), i, half), F.lit(15)), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        moved_high = F.pmod(pair["high"] + F.pmod(shift(i, pair["low"]), highs), highs)
        moved_low = F.pmod(pair["low"] + F.pmod(shift(i, pair["high"]), lows), lows)
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, moved_high).otherwise(pair["high"]).alias("high"),
            F.when(odd, pair["low"]).otherwise(moved_low).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), start, turn)


def _padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def luhn_sum(digits: Column, from_right: int) -> Column:
    """Sum of the digits as a card's check sum counts them; the last digit is place ``from_right``."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((i + from_right) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """Keeps the first digit (the card's kind) and the length, and sets a valid check digit."""
    n = F.length(value) - 2
    half = F.floor(n / 2).cast("int")
    power = lambda width: F.rpad(F.lit("1"), width + 1, F.lit("0")).cast("long")
    inner = permute(
        F.substring(value, F.lit(2), half), F.substring(value, half + 2, n - half), power(half), power(n - half), key, "card"
    )
    digits = _let(inner, lambda p: F.concat(F.substring(value, 1, 1), _padded(p["high"], half), _padded(p["low"], n - half)))
    closed = _let(digits, lambda d: F.concat(d, F.pmod(-luhn_sum(d, 1), F.lit(10)).cast("string")))
    return F.when(luhn_sum(value, 0) % 10 == 0, closed).otherwise(value)


def _grouped_card(value: Column, key: str) -> Column:
    """A card number written in groups of four, which stay."""
    sign = F.substring(value, 5, 1)
    digits = _card(F.translate(value, " -", ""), key)
    return F.regexp_replace(digits, F.lit(r"(\d{4})(?=\d)"), F.concat(F.lit("$1"), sign))


def _phone(value: Column, key: str) -> Column:
    """Permutes the ten digits, and keeps prefix and signs.

    Area and exchange codes below 200 are never assigned, but are written all
    the same. Each code stays on its side of 200, so an assignable number gets
    an assignable one.
    """
    digits = F.right(F.regexp_replace(value, r"\D", ""), F.lit(10))
    area, exchange, line = (F.substring(digits, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    lowest = lambda code: F.when(code < 200, 0).otherwise(200)
    codes = lambda code: F.when(code < 200, 200).otherwise(800)
    moved = permute(
        area - lowest(area), (exchange - lowest(exchange)) * 10_000 + line, codes(area), codes(exchange) * 10_000, key, "phone"
    )
    parts = r"^(.*?)\d{3}(\D+)\d{3}(\D)\d{4}$"
    body = F.regexp_replace(value, r"^\+1", "+")
    lead, middle, last = (F.regexp_extract(body, parts, i) for i in (1, 2, 3))
    return F.concat(
        F.when(value.startswith("+1"), F.concat(F.lit("+1"), F.substring(lead, F.lit(2), F.length(lead)))).otherwise(lead),
        _let(
            moved,
            lambda p: F.concat(
                _padded(p["high"] + lowest(area), 3),
                middle,
                _padded(F.floor(p["low"] / 10_000) + lowest(exchange), 3),
                last,
                _padded(p["low"] % 10_000, 4),
            ),
        ),
    )


def _address(value: Column, key: str) -> Column:
    """Permutes the 32 bits of an IPv4 address; a part above 255 makes it something else, which stays."""
    part = lambda i: F.element_at(F.split(value, r"\."), i).cast("long")
    moved = permute(part(1) * 256 + part(2), part(3) * 256 + part(4), 65_536, 65_536, key, "address")
    parts = lambda p: F.concat_ws(
        ".", *(x.cast("long").cast("string") for h in ("high", "low") for x in (F.floor(p[h] / 256), p[h] % 256))
    )
    valid = (part(1) < 256) & (part(2) < 256) & (part(3) < 256) & (part(4) < 256)
    return F.when(valid, _let(moved, parts)).otherwise(value)


def _social(value: Column, key: str) -> Column:
    """Permutes a social security number within issued ranges: no area 000, 666 or from 900, no zero parts."""
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    moved = permute(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9_999 + serial - 1, 898, 99 * 9_999, key, "social")
    text = lambda p: F.concat_ws(
        "-",
        _padded(p["high"] + F.when(p["high"] >= 665, 2).otherwise(1), 3),
        _padded(F.floor(p["low"] / 9_999) + 1, 2),
        _padded(p["low"] % 9_999 + 1, 4),
    )
    return F.when(valid, _let(moved, text)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Permutes days; a date that the calendar lacks, or after the last day covered, stays."""
    sign = F.substring(value, 5, 1)
    day = F.datediff(F.try_to_timestamp(F.translate(value, "/.", "--"), F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = permute(F.floor(day / DAY_LOW), day % DAY_LOW, DAY_HIGH, DAY_LOW, key, "date")
    text = lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["high"] * DAY_LOW + p["low"]).cast("int")).cast("string")
    return F.when(day < DAY_HIGH * DAY_LOW, F.regexp_replace(_let(moved, text), F.lit("-"), sign)).otherwise(value)


def _email(value: Column, key: str) -> Column:
    """A mailbox named by a keyed hash, at a host that never exists; upper and lower case count as one."""
    return F.concat(F.lit("u"), F.left(keyed_hash(key, F.lit("email"), F.lower(value)), F.lit(16)), F.lit("@mail.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its check comes back unchanged."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(r"^\d+$"), _card(value, key))
        .when(value.rlike(r"^\d{4}[ -]\d{4}[ -]"), _grouped_card(value, key))
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _social(value, key))
        .when(value.rlike(r"^\d{4}([-/.])\d{2}\1\d{2}$"), _date(value, key))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
        .otherwise(_phone(value, key))
    )


def replace_personal_data(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``documents`` with pseudonyms in the text, and ``replaced``: how many values changed.

    ``key`` is secret and may not be empty; another key gives other pseudonyms. Recognised are e-mail
    addresses, North American phone and social security numbers, IPv4
    addresses, payment card numbers and dates written year first. A NULL or
    empty text stays as it is. Other columns are kept; one named
    ``replaced`` is replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col(text_col)
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(f"({ANY})".replace(r"\1", r"\2")), F.lit(1)))
    matched = documents.withColumn("__found", found)
    named = matched.withColumn("__named", F.transform("__found", lambda v: pseudonym(v, key)))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.coalesce("__named"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    some = F.size("__found") > 0
    changed = F.size(F.filter(F.zip_with("__found", "__named", lambda a, b: a != b), lambda x: x))
    return (
        named.withColumn(text_col, F.when(some, joined).otherwise(text))
        .withColumn("replaced", F.when(some, changed).otherwise(0))
        .drop("__found", "__named")
    )


def run_pseudonyms(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced.

    The key comes from the setting ``spark.meterlake.pseudonym.key`` unless
    given. Without either, the run draws a key of its own: equal values stay
    linked within its result, but not with the results of other runs.
    """
    key = key or spark.conf.get("spark.meterlake.pseudonym.key", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, data_dir, "documents"), key).select("doc_id", "replaced", "text")
