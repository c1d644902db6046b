"""Parsing of the typed payload members: user ids, event times and event ids."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value.

    User ids may be written in any script's decimal digits; translating them
    to ASCII lets Spark's integer cast do the range check.
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        char = chr(code)
        if unicodedata.category(char) == "Nd":
            source.append(char)
            target.append(str(unicodedata.digit(char)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()

# Optional sign and ASCII digits, nothing else (after digit translation).
_USER_ID_SHAPE = r"^[+-]?[0-9]+\z"

# Event time: local date-time with optional seconds and 1-9 fraction digits,
# then an optional offset (Z, z, +hh:mm or -hh:mm, optionally :ss) and an
# optional [region].  Group 1 is the local part; the rest is checked for
# shape and then ignored.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[Tt]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)"
    r"(?:(?:[Zz]|[+-]\d\d:\d\d(?::\d\d)?)(?:\[[^\]]+\])?)?\z"
)


def user_id_value(text: Column) -> Column:
    """A user id string as a 32-bit integer, or null.

    Accepts an optional ``+``/``-`` and decimal digits of any script, leading
    zeros included; white space, fractions, empty strings and values outside
    the signed 32-bit range give null.
    """
    ascii_digits = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    return F.when(
        ascii_digits.rlike(_USER_ID_SHAPE), ascii_digits.try_cast("int")
    )


def event_time_value(text: Column, zone: str = "UTC") -> Column:
    """An event time string as a TIMESTAMP, or null.

    The local date-time is read as one of ``zone`` (any offset or region in the
    text is ignored) and cut to milliseconds.  Strings of another shape and impossible dates or
    times give null.
    """
    local = F.upper(F.regexp_extract(text, EVENT_TIME_PATTERN, 1))
    # HH:mm alone gets zero seconds; the Z suffix pins the cast to UTC
    # whatever the session time zone is.
    local = F.when(F.length(local) == 16, F.concat(local, F.lit(":00"))).otherwise(local)
    parsed = F.when(local != "", F.concat(local, F.lit("Z")).try_cast("timestamp"))
    if zone != "UTC":
        parsed = F.to_utc_timestamp(parsed, zone)
    return F.date_trunc("millisecond", parsed)


def epoch_second(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded toward zero (BIGINT)."""
    millis = F.unix_millis(ts)
    return ((millis - millis % 1000) / 1000).cast("long")


def stable_event_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A lower-case UUID-shaped id that depends only on a message's position.

    Re-reading the same message (same topic, partition and offset) always
    yields the same id, so replays overwrite instead of duplicating.
    """
    digest = F.md5(F.concat_ws("/", topic, partition.cast("string"), offset.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
