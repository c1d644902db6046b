"""Decode, validate and type event payloads.

A record is a valid event when its value is exactly one JSON object whose
required members are present as JSON strings, with ``user_id`` an optional
sign and decimal digits within the signed 32-bit range and ``event_time`` an
ISO local date-time (any offset or region suffix is ignored and the time read
as UTC, cut to milliseconds).  Each job names the members it needs:

* course-topic jobs: all five members,
* the active-users job: ``user_id`` only,
* the played-time job: everything but ``session_id``.

Rows that fail are not dropped silently: :func:`check_events` gives each row
the first failing member and a reason (``bad_json``, ``missing``,
``not_string`` or ``bad_value``), which feeds the quarantine outputs.

The payload is parsed once per row; every member is read from that parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.payload import (
    MEMBERS,
    enable_last_member_wins,
    members_struct,
    parse_wrapped,
    utf8_text,
    variant_kind,
    variant_string,
)
from clickpulse.functions.values import epoch_second, event_time_value, user_id_value

ALL_MEMBERS = MEMBERS
USER_MEMBERS = ("user_id",)
VIDEO_MEMBERS = ("course_id", "user_id", "event_type", "event_time")

_PARSED = {"user_id": "user_id", "event_time": "event_time"}


def parse_payload(records: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Add ``value_text``, ``json_ok`` and, per member, ``<m>_kind`` and ``<m>_text``.

    Kinds are 'absent', 'string' or 'other'; texts are the unescaped string
    values (null unless the kind is 'string').  Nothing is filtered.

    The work is staged in separate projections (parse once, cast the object
    to a struct of the named members once, then classify each member) so
    that no expression is evaluated twice per row.
    """
    enable_last_member_wins(records.sparkSession)
    base = [F.col(c) for c in records.columns]
    staged = records.select(*base, utf8_text("value").alias("value_text"))
    staged = staged.select("*", parse_wrapped(F.coalesce(F.col("value_text"), F.lit(""))).alias("_wrapped"))
    staged = staged.select("*", members_struct(F.col("_wrapped"), F.coalesce(F.col("value_text"), F.lit("")), members).alias("_members")).drop("_wrapped")
    staged = staged.select(
        "*",
        F.col("_members").isNotNull().alias("json_ok"),
        *[F.col("_members")[name].alias(f"_v_{name}") for name in members],
    ).drop("_members")
    staged = staged.select("*", *[variant_kind(F.col(f"_v_{name}")).alias(f"{name}_kind") for name in members])
    texts = [variant_string(F.col(f"_v_{name}"), F.col(f"{name}_kind")).alias(f"{name}_text") for name in members]
    staged = staged.select("*", *texts)
    return staged.drop(*[f"_v_{name}" for name in members])


def _barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator.

    A filter on the decoded columns (``reason IS NULL``) would otherwise be
    pushed below the projections that compute them, inlining the JSON parse
    into the predicate once per reference.  Filters are not pushed through a
    generator's output, so the parse runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def check_events(
    records: DataFrame, members: Sequence[str] = MEMBERS, keep_text: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Parse and validate; adds typed members plus ``reason`` and ``field``.

    Typed columns: the string members under their own names, ``user_id`` as
    INT and ``event_time`` as TIMESTAMP.  ``reason``/``field`` describe the
    first failure in member order and are null for valid rows.  The raw
    ``value`` bytes are dropped after parsing; ``value_text`` is kept only
    with ``keep_text`` (the quarantine needs it, metrics do not).  Event times
    are read as local times of ``zone``.
    """
    parsed = parse_payload(records, members).drop("value")
    if not keep_text:
        parsed = parsed.drop("value_text")
    typed = []
    for name in members:
        if name == "user_id":
            typed.append(user_id_value(F.col("user_id_text")).alias("user_id"))
        elif name == "event_time":
            typed.append(event_time_value(F.col("event_time_text"), zone).alias("event_time"))
        else:
            typed.append(F.col(f"{name}_text").alias(name))
    parsed = _barrier(parsed.select("*", *typed))

    reason = F.when(~F.col("json_ok"), F.lit("bad_json"))
    field = F.when(~F.col("json_ok"), F.lit(None).cast("string"))
    for name in members:
        kind = F.col(f"{name}_kind")
        failed = kind == "absent"
        reason = reason.when(failed, F.lit("missing"))
        field = field.when(failed, F.lit(name))
        failed = kind == "other"
        reason = reason.when(failed, F.lit("not_string"))
        field = field.when(failed, F.lit(name))
        if name in _PARSED:
            failed = F.col(_PARSED[name]).isNull()
            reason = reason.when(failed, F.lit("bad_value"))
            field = field.when(failed, F.lit(name))
    # CASE branches are tried in member order, so the first match is the
    # first failing member.
    return parsed.select("*", reason.alias("reason"), field.alias("field"))


def valid_events(records: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Rows of ``records`` whose required members are all valid, with typed columns."""
    checked = check_events(records, members)
    return checked.where(F.col("reason").isNull())


def decode_payload(records: DataFrame) -> DataFrame:
    """Every row with its five members as raw strings and a JSON-object flag."""
    parsed = parse_payload(records, MEMBERS)
    return parsed.select(
        "partition",
        "offset",
        "json_ok",
        F.col("course_id_text").alias("course_id"),
        F.col("user_id_text").alias("user_id_text"),
        F.col("session_id_text").alias("session_id"),
        F.col("event_type_text").alias("event_type"),
        F.col("event_time_text").alias("event_time_text"),
    )


def decode_events(records: DataFrame) -> DataFrame:
    """Valid course-topic events as typed columns, repeats kept."""
    return valid_events(records, ALL_MEMBERS).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "course_id",
        "user_id",
        "session_id",
        "event_type",
        "event_time",
    )


def invalid_events(records: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Quarantine: rows that fail validation, with the payload text and the first failure."""
    checked = check_events(records, members, keep_text=True)
    return checked.where(F.col("reason").isNotNull()).select(
        "partition",
        "offset",
        "timestamp",
        F.col("value_text").alias("value"),
        "reason",
        "field",
    )


def decode_user_events(records: DataFrame) -> DataFrame:
    """User-topic rows with a valid user id; other members may be anything."""
    return valid_events(records, USER_MEMBERS).select(
        "partition", "offset", "timestamp", "user_id"
    )


def decode_video_events(records: DataFrame) -> DataFrame:
    """Video-topic rows in the played-time shape; ``session_id`` is not needed."""
    return valid_events(records, VIDEO_MEMBERS).select(
        "partition",
        "offset",
        "timestamp",
        "course_id",
        "user_id",
        "event_type",
        epoch_second(F.col("event_time")).alias("event_second"),
    )


def decode_user_events_timed(records: DataFrame) -> DataFrame:
    """User-topic rows with a valid user id and a valid event time."""
    return valid_events(records, ("user_id", "event_time")).select(
        "partition", "offset", "timestamp", "user_id", "event_time"
    )


def decode_video_events_timed(records: DataFrame) -> DataFrame:
    """:func:`decode_video_events` plus the decoded ``event_time``."""
    return valid_events(records, VIDEO_MEMBERS).select(
        "partition",
        "offset",
        "timestamp",
        "course_id",
        "user_id",
        "event_type",
        "event_time",
        epoch_second(F.col("event_time")).alias("event_second"),
    )


def decode_videos(records: DataFrame) -> DataFrame:
    """:func:`decode_video_events` for records that also name their video, with ``video_id``."""
    return valid_events(records, (*VIDEO_MEMBERS, "video_id")).select(
        "partition",
        "offset",
        "course_id",
        "video_id",
        "user_id",
        "event_type",
        epoch_second(F.col("event_time")).alias("event_second"),
    )


def decode_video_positions(records: DataFrame) -> DataFrame:
    """:func:`decode_video_events` with the video and the second in it, each null if not given properly.

    ``video_id`` must be a JSON string and ``position`` a JSON number from 0 to the
    largest 32-bit integer, which is rounded down.
    """
    valid = check_events(records, VIDEO_MEMBERS, keep_text=True).where(F.col("reason").isNull())
    whole = valid.withColumn("_payload", F.try_parse_json("value_text"))
    member = lambda name: F.try_variant_get("_payload", f"$.{name}", "variant")
    whole = whole.withColumn("_video", member("video_id")).withColumn("_position", member("position"))
    number = F.schema_of_variant("_position").rlike("^(BIGINT|DECIMAL|FLOAT|DOUBLE)")
    position = F.when(number, F.try_variant_get("_position", "$", "double"))
    return whole.select(
        "partition",
        "offset",
        "course_id",
        "user_id",
        "event_type",
        epoch_second(F.col("event_time")).alias("event_second"),
        variant_string(F.col("_video"), variant_kind(F.col("_video"))).alias("video_id"),
        F.when(position.between(0, 2**31 - 1), F.floor(position)).alias("position"),
    )
