"""Parsing of the text fields that marketplace and lookup APIs return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale time as the marketplace writes it: ISO date and time without a
# zone, with an optional fraction of up to six digits.
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# A "USD" field with a JSON number, kept exactly as written.
USD_NUMBER_PATTERN = r'"USD"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; other characters are kept."""
    return F.translate(_col(c), _UPPER, _LOWER)


def trim_ws(c) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_sale_time(c) -> Column:
    """Sale time text to a UTC timestamp; any other shape gives null.

    Relies on the session time zone being UTC (see ``session.use_utc``).
    Impossible dates such as February 30 give null as well.
    """
    text = _col(c)
    return F.when(text.rlike(SALE_TIME_PATTERN), text.try_cast("timestamp"))


def epoch_seconds(c) -> Column:
    """Whole epoch seconds of a timestamp; any fraction is dropped."""
    return F.unix_seconds(_col(c))


def read_number(c) -> Column:
    """Text to double; surrounding white space is ignored and anything that
    is not a finite plain number ('', 'NaN', '0x10', '1e400') gives null."""
    text = trim_ws(c)
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) <= F.lit(1.7976931348623157e308))
    return F.when(text.rlike(NUMBER_PATTERN) & finite, value)


def scale_units(c, decimals) -> Column:
    """Base units (wei, token units) as text to coins as a double."""
    divisor = F.pow(F.lit(10.0), decimals if isinstance(decimals, Column) else F.lit(decimals))
    return read_number(c) / divisor


def is_digits(c) -> Column:
    """True when the text is a non-empty run of ASCII digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def whole_json(c) -> Column:
    """Text that is one JSON value and nothing else, as a variant; null otherwise.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed as a field between others: with anything before or after its
    value, the object around it is broken or has another number of fields.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"value":'), _col(c), F.lit(',"complete":true}')))
    fields = framed.cast("map<string,variant>")
    return F.when(F.size(fields) == 2, fields["value"])


def rate_answer_text(body) -> Column:
    """The ETH.USD number of a price answer, as written, or null.

    An answer counts only when the whole body parses as JSON and ETH.USD is
    a JSON number; throttled (``{"ETH": {}}``), error and cut-off bodies give
    null.
    """
    written = F.regexp_extract_all(_col(body), F.lit(USD_NUMBER_PATTERN))

    def as_written(found: Column) -> Column:
        # Other fields can be named USD too: take the number with the value of this one.
        value = F.try_variant_get(found, "$", "double")
        is_number = F.schema_of_variant(found).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return F.when(is_number, F.get(F.filter(written, lambda text: text.try_cast("double") == value), F.lit(0)))

    # A lambda's argument is computed once, so the body is parsed once.
    found = F.try_variant_get(whole_json(body), "$.ETH.USD", "variant")
    return F.get(F.transform(F.array(found), as_written), F.lit(0))
