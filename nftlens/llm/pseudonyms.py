"""Format-preserving pseudonyms for personal data, in column expressions.

Every valid card number, phone number, social security number, IP address,
date and e-mail address is replaced by another valid one.  The replacement is
a keyed permutation (a Feistel network over all values of the format), so
equal values get equal pseudonyms in all documents, different values stay
different, and whoever holds the key can map them back.  Everything runs
inside the JVM; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.llm.quality import let

ROUNDS = 8

_DATE = r"(?:(?:18|19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01]))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: After a word for telephones, or a number that stands alone.
_CALL = r"(?:(?<=(?i:tel|fono|phone|m[oó]vil|call|llame)[.: ]{1,3})|\A(?=[\d ]{11}\z))"
#: Formats by kind, tried in this order at each place of a text.
#: Groups that may repeat without limit do so possessively: otherwise Java goes one
#: call deeper with each repeat, and a long value overflows the stack.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++",
    "date": rf"(?<![\d-]){_DATE}(?![\d-])",
    "short date": r"(?<![\d./-])(?:[0-3]?\d\.[0-3]?\d\.|[0-3]?\d/[0-3]?\d/|[0-3]?\d-[0-3]?\d-)(?:18|19|20)\d\d(?![\d/-])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    # With a country code, then as written in Germany, France and Spain.  Three groups of
    # three digits are as likely an amount, unless a word before them says otherwise.
    "abroad": r"(?<![\d+])(?:\+|00)[2-9]\d(?:(?: ?\(0\) ?| ?[/-] ?|[ .])?\d){6,13}(?!\d)",
    "national": (r"(?<![\d.,+/-])(?:0[1-9](?:[ .-]?\d\d){4}|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3} ?[ /-] ?)"
                 r"\d{2,4}(?:[ -]?\d{2,3}){1,3}|[6-9]\d\d(?:(?:-\d{3}){2}|(?:[ -]\d\d){3})"
                 rf"|(?=[6-9]){_CALL}[6-9]\d\d(?: \d{{3}}){{2}})(?![ -]?\d)"),
    "card": r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,}+(?![A-Za-z])",
}
#: How cards print their number; other groupings count where none of these is valid.
USUAL_CARD = r"^(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})[ -]?$"
ANY = "|".join(f"(?:{p})" for p in FORMATS.values())


def permuted(value: Column, high: Column | int, low: Column | int, kind: str, key: Column) -> Column:
    """A keyed permutation of the integers below ``high * low``.

    The value is split into two digits of these bases.  Rounds add a keyed
    hash of one digit to the other in turn, which can be undone.
    """
    high, low = (x if isinstance(x, Column) else F.lit(x).cast("long") for x in (high, low))

    def hashed(digit: Column, step: Column) -> Column:
        text = F.concat_ws("|", key, F.lit(kind), step, digit)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.struct(((s["h"] + hashed(s["l"], i)) % high).alias("h"), s["l"].alias("l"))
                      ).otherwise(F.struct(s["h"].alias("h"), ((s["l"] + hashed(s["h"], i)) % low).alias("l")))

    return let(value.cast("long"), lambda v: F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(_quotient(v, low).alias("h"), (v % low).alias("l")),
        turn, lambda s: s["h"] * low + s["l"]))


def _quotient(a: Column, b: Column | int) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b).cast("long"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _number(digits: Column, start: int, length: int) -> Column:
    return F.substring(digits, start, length).cast("long")


def _padded(value: Column, length: Column | int) -> Column:
    return F.lpad(value.cast("string"), length, "0")


def _refilled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced in order."""
    return F.aggregate(
        F.split(template, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.when(c.rlike(r"\d"), F.struct(
            F.concat(s["out"], digits.substr(s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
        lambda s: s["out"])


def _email(found: Column, key: Column) -> Column:
    """Letters from a keyed hash for the name; the host stays."""
    name = F.lower(F.substring_index(found, "@", 1))
    letters = F.translate(F.sha2(F.concat_ws("|", key, F.lit("email"), name), 256),
                          "0123456789", "ghijklmnop")
    return F.concat(F.substring(letters, 1, 16), F.lit("@"), F.substring_index(found, "@", -1))


def _date(found: Column, key: Column) -> Column:
    """Another day of the same century."""
    year = _quotient(F.substring(found, 1, 4).cast("long") - 1, 100) * 100 + 1
    first = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    leap = (year + 99) % 400 == 0  # 36,525 days are 75 * 487, 36,524 are 92 * 397
    day = permuted(F.datediff(found.cast("date"), first), F.when(leap, 75).otherwise(92).cast("long"),
                   F.when(leap, 487).otherwise(397).cast("long"), "date", key)
    return F.when(F.try_to_date(found, "yyyy-MM-dd").isNull(), found).otherwise(
        F.date_add(first, day.cast("int")).cast("string"))


def _short_date(found: Column, key: Column) -> Column:
    """Day, month and year, or month, day and year where only that is a date."""
    parts = F.split(found, "[./-]")
    first, second, year = (F.get(parts, i) for i in range(3))
    day_first = second.cast("int") <= 12
    iso = F.concat_ws("-", year, F.lpad(F.when(day_first, second).otherwise(first), 2, "0"),
                      F.lpad(F.when(day_first, first).otherwise(second), 2, "0"))

    def written(new: Column) -> Column:
        month, day = F.substring(new, 6, 2), F.substring(new, 9, 2)
        text = F.call_function("concat_ws", F.regexp_extract(found, "[./-]", 0), F.when(day_first, day).otherwise(month),
                           F.when(day_first, month).otherwise(day), F.substring(new, 1, 4))
        padded = (F.length(first) == 2) & (F.length(second) == 2)
        return F.when(padded, text).otherwise(F.regexp_replace(text, r"\b0", ""))

    return F.when(F.try_to_date(iso, "yyyy-MM-dd").isNull(), found).otherwise(
        let(let(iso, lambda d: _date(d, key)), written))


def _ip(found: Column, key: Column) -> Column:
    value = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"), lambda a, x: a * 256 + x.cast("long"))
    return let(permuted(value, 65536, 65536, "ip", key), lambda v: F.concat_ws(".", *[
        (F.shiftright(v, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def _phone(found: Column, key: Column) -> Column:
    """Area and exchange codes begin with 2 to 9: 800 * 800 * 10,000 numbers."""
    digits = _digits(found)
    own = F.right(digits, F.lit(10))
    value = ((_number(own, 1, 3) - 200) * 800 + _number(own, 4, 3) - 200) * 10_000 + _number(own, 7, 4)
    new = let(permuted(value, 80_000, 80_000, "phone", key), lambda v: F.concat(
        _padded(_quotient(v, 8_000_000) + 200, 3), _padded(_quotient(v, 10_000) % 800 + 200, 3),
        _padded(v % 10_000, 4)))
    return _refilled(found, F.concat(digits.substr(F.lit(1), F.length(digits) - 10), new))


def _other_phone(found: Column, key: Column, kept: int) -> Column:
    """The first digits, with the country or the kind of network, stay."""
    spoken = F.regexp_replace(found, r"^00", "+")
    digits = _digits(spoken)
    n = F.length(digits) - kept
    half = F.pow(F.lit(10.0), F.floor(n / 2)).cast("long")
    rest = F.pow(F.lit(10.0), n - F.floor(n / 2)).cast("long")
    own = permuted(digits.substr(F.lit(kept + 1), n), rest, half, "phone", F.concat_ws("|", key, F.substring(digits, 1, kept)))
    new = F.concat(F.substring(digits, 1, kept), F.lpad(own.cast("string"), n, F.lit("0")))
    return F.when(found.startswith("00"), F.concat(F.lit("00"), _refilled(F.substring(found, 3, 99), new))
                  ).otherwise(_refilled(found, new))


def _ssn(found: Column, key: Column) -> Column:
    """898 areas (001 to 899 without 666), 99 groups and 9,999 serial numbers."""
    area = F.substring(found, 1, 3).cast("long")
    value = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + F.substring(found, 5, 2).cast("long") - 1
             ) * 9_999 + F.substring(found, 8, 4).cast("long") - 1
    new = permuted(value, 898 * 99, 9_999, "ssn", key)
    return let(new, lambda v: let(_quotient(v, 99 * 9_999), lambda a: F.concat_ws(
        "-", _padded(a + F.when(a >= 665, 2).otherwise(1), 3),
        _padded(_quotient(v, 9_999) % 99 + 1, 2), _padded(v % 9_999 + 1, 4))))


def _card(found: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is the check digit."""
    digits = _digits(found)
    n = F.length(digits) - 1
    half = F.pow(F.lit(10.0), F.floor(n / 2)).cast("long")
    rest = F.pow(F.lit(10.0), n - F.floor(n / 2)).cast("long")
    body = permuted(digits.substr(F.lit(1), n), rest, half, "card", key)
    new = let(F.lpad(body.cast("string"), n, F.lit("0")), lambda b: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(b, c.cast("string"))),
        lambda x: F.call_function("luhn_check", x))[0])
    return F.when(F.call_function("luhn_check", digits), _refilled(found, new)).otherwise(found)


def _card_places(pieces: Column) -> Column:
    """(first piece, number of pieces, text) of the valid card numbers in a run
    of digit groups, none over another."""

    def valid(text: Column) -> Column:
        return let(_digits(text), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))

    def from_piece(i: Column) -> Column:
        sizes = F.sequence(F.least(F.lit(19), F.size(pieces) - i + 1), F.lit(1), F.lit(-1))
        return F.filter(F.transform(sizes, lambda k: F.struct(
            i.alias("i"), k.alias("k"), F.array_join(F.slice(pieces, i, k), "").alias("text"))),
            lambda s: valid(s["text"]))

    def apart(places: Column) -> Column:
        return F.aggregate(places, F.slice(places, 1, 0), lambda kept, s: F.when(
            (F.size(kept) == 0) | (s["i"] >= F.element_at(kept, -1)["i"] + F.element_at(kept, -1)["k"]),
            F.array_append(kept, s)).otherwise(kept))

    found = F.flatten(F.transform(F.sequence(F.lit(1), F.size(pieces)), from_piece))
    return let(found, lambda all_: let(F.filter(all_, lambda s: s["text"].rlike(USUAL_CARD)), lambda usual: let(
        F.when(F.size(usual) > 0, usual).otherwise(all_), apart)))


def _pieces(found: Column) -> Column:
    """Digit groups with the separator that follows them."""
    return F.split(found, "(?<=[ -])")


def _cards(found: Column, key: Column) -> Column:
    """A run of digit groups with its card numbers replaced."""

    def joined(pieces: Column, places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
            lambda a, s: F.struct(
                F.concat(a["out"], F.array_join(F.slice(pieces, a["at"], s["i"] - a["at"]), ""),
                         _card(s["text"], key)).alias("out"), (s["i"] + s["k"]).alias("at")),
            lambda a: F.concat(a["out"], F.array_join(F.slice(pieces, a["at"], F.size(pieces)), "")))

    return let(_pieces(found), lambda p: let(_card_places(p), lambda places: joined(p, places)))


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of a value in one of the formats."""
    whole = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in FORMATS.items()}
    return (F.when(whole["email"], _email(found, key)).when(whole["date"], _date(found, key))
            .when(whole["short date"], _short_date(found, key))
            .when(whole["ip"], _ip(found, key)).when(whole["phone"], _phone(found, key))
            .when(whole["abroad"], _other_phone(found, key, 3)).when(whole["national"], _other_phone(found, key, 2))
            .when(whole["ssn"], _ssn(found, key)).when(whole["card"], _cards(found, key))
            .otherwise(found))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms for the personal data in ``text_col``.

    Adds ``n_personal``, the number of values replaced, in place of any column of
    that name.  E-mail names, which have no fixed set of values, become 16
    letters of a keyed hash.  Card numbers with a wrong check digit and days
    that don't exist are no valid values and stay.  Null texts stay null with
    0 values; repeated rows get the same pseudonyms; an empty table stays empty.

    Whoever has ``key`` can undo the pseudonyms.  It is read from a table of one
    row, so that neither plans nor event logs show it.
    """
    secret = docs.sparkSession.sql("SELECT * FROM VALUES (:secret) AS t(secret)", {"secret": key}).scalar()
    given = [c for c in docs.columns if c != "n_personal"]
    text, own = F.col("text"), F.col("secret")
    found = docs.select(F.struct(*given).alias("row"), F.col(text_col).alias("text"), secret.alias("secret"),
                        F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda x: pseudonym(x, own)))
    replaced = let(F.split(text, ANY, -1), lambda b: F.concat(
        F.array_join(F.transform("new", lambda x, i: F.concat(F.get(b, i), x)), ""), F.element_at(b, -1)))
    # A run of digit groups may hold more than one card number.
    count = F.aggregate(F.arrays_zip("found", "new"), F.lit(0), lambda n, x: n + F.when(
        x["found"] == x["new"], 0).when(x["found"].rlike(r"^(?:\d[ -]?){20,}+$"), F.size(_card_places(_pieces(x["found"]))))
        .otherwise(1))
    some = F.size("found") > 0
    return new.select(*[F.when(some, replaced).otherwise(text).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
                        for c in given], F.when(some, count).otherwise(0).cast("long").alias("n_personal"))
