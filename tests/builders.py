"""Small record tables built inside tests."""

from __future__ import annotations

import datetime as dt
import json

from clickpulse.sources.records import RECORD_SCHEMA

T0 = dt.datetime(2026, 9, 13, 8, 0, 0, tzinfo=dt.timezone.utc)


def payload(course="crs-000001", user="42", session="s-1", event_type="play_video", event_time="2026-09-13T08:00:00.000", **extra):
    body = {"course_id": course, "user_id": user, "session_id": session, "event_type": event_type, "event_time": event_time}
    body.update(extra)
    return json.dumps(body).encode()


def record_rows(items, topic="events_by_user_id_course_id"):
    """items: (key bytes|None, value bytes, partition, offset, seconds after T0)."""
    rows = []
    for key, value, partition, offset, seconds in items:
        rows.append((key, value, topic, partition, offset, T0 + dt.timedelta(seconds=seconds)))
    return rows


def records_df(spark, items, topic="events_by_user_id_course_id"):
    return spark.createDataFrame(record_rows(items, topic), RECORD_SCHEMA)
