"""Plain-Python models of the decode and metric rules, used as test oracles.

They run row by row on small inputs collected to the test process, so they
are only for checking the Spark plans on test-sized data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

MEMBERS = ("course_id", "user_id", "session_id", "event_type", "event_time")

_TIME = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
    r"(?:(?:[Zz]|[+-][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)(?:\[[^\]]+\])?)?\Z"
)
_USER = re.compile(r"^[+-]?\d+\Z")


def _reject_constant(name):
    raise ValueError(name)


def text_of(raw: bytes | None) -> str | None:
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def parse_object(raw: bytes | None):
    """The payload as a dict (last repeated member wins), or None."""
    text = text_of(raw) or ""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def parse_user_id(text: str):
    if not _USER.match(text) or text != text.strip() or "\n" in text:
        return None
    sign = -1 if text[0] == "-" else 1
    digits = text.lstrip("+-")
    value = sign * int("".join(str(int(c)) for c in digits))
    return value if -(2**31) <= value < 2**31 else None


def parse_event_time(text: str):
    m = _TIME.match(text)
    if not m:
        return None
    local = m.group(1).upper()
    date, clock = local.split("T")
    parts = clock.split(":")
    hour, minute = int(parts[0]), int(parts[1])
    second, micros = 0, 0
    if len(parts) == 3:
        sec = parts[2]
        if "." in sec:
            whole, frac = sec.split(".")
            second = int(whole)
            micros = int((frac + "000")[:3]) * 1000
        else:
            second = int(sec)
    y, mo, d = (int(x) for x in date.split("-"))
    try:
        return dt.datetime(y, mo, d, hour, minute, second, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def check(raw: bytes | None, members=MEMBERS):
    """(typed dict or None, reason, field) under the validity rules."""
    obj = parse_object(raw)
    if obj is None:
        return None, "bad_json", None
    out = {}
    for name in members:
        if name not in obj:
            return None, "missing", name
        value = obj[name]
        if not isinstance(value, str):
            return None, "not_string", name
        if name == "user_id":
            value = parse_user_id(value)
            if value is None:
                return None, "bad_value", name
        elif name == "event_time":
            value = parse_event_time(value)
            if value is None:
                return None, "bad_value", name
        out[name] = value
    return out, None, None


def epoch_second(ts: dt.datetime) -> int:
    millis = int(ts.timestamp() * 1000) if ts.microsecond % 1000 == 0 else None
    if millis is None:
        millis = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
    return int(millis / 1000) if millis >= 0 else -((-millis) // 1000)


def micros_of(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def window_ends(micros: int, size_us: int, slide_us: int):
    first = micros - micros % slide_us + slide_us
    return [first + k * slide_us for k in range(size_us // slide_us)]


def played_seconds(timeline):
    """timeline: list of (second, order..., event_type) already sorted."""
    total = 0
    for i, entry in enumerate(timeline):
        if entry[-1] == "play_video" and i + 1 < len(timeline):
            total += timeline[i + 1][0] - entry[0]
    return total


def stable_id(topic, partition, offset):
    digest = hashlib.md5(f"{topic}/{partition}/{offset}".encode()).hexdigest()
    return "-".join([digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]])
