"""Settings of the seven platform jobs: topic, consumer group, start policy and store.

The consumer group names, topics, start policies and table names are those
the platform's deployment uses, so stored positions and tables line up with
what earlier runs left behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from clickpulse.sources.records import COURSE_TOPIC, USER_TOPIC, VIDEO_TOPIC


@dataclass(frozen=True)
class JobPreset:
    name: str
    group_id: str
    topic: str
    reset: str  # 'earliest' or 'latest': where a partition without a commit starts
    table: str  # table the job writes
    batch_interval: str = "10 seconds"


# The seven jobs: (job, consumer group, topic, start policy, output table).
ACTIVE_USERS = JobPreset("active_users", "active-users-writer", USER_TOPIC, "latest", "active_users")
ACTIVE_USERS_IN_COURSE = JobPreset(
    "active_users_in_course", "active-users-in-course-writer", COURSE_TOPIC, "latest", "active_users_in_course"
)
EVENT_TYPE_COUNT = JobPreset(
    "event_type_count", "event-type-counter-writer", COURSE_TOPIC, "latest", "event_types_count"
)
EVENT_TYPE_COUNT_IN_COURSE = JobPreset(
    "event_type_count_in_course",
    "event-type-counter-in-course-writer",
    COURSE_TOPIC,
    "latest",
    "event_types_count_in_course",
)
COURSE_PLAYED_TIME = JobPreset(
    "course_played_time", "course-played-time-writer", VIDEO_TOPIC, "latest", "course_played_time"
)
EVENT_LOG = JobPreset("event_log", "cassandra-writer", COURSE_TOPIC, "earliest", "events_by_user_course")
RAW_BACKUP = JobPreset("raw_backup", "exporter", COURSE_TOPIC, "earliest", "backup")

ALL_JOBS = (
    ACTIVE_USERS,
    ACTIVE_USERS_IN_COURSE,
    EVENT_TYPE_COUNT,
    EVENT_TYPE_COUNT_IN_COURSE,
    COURSE_PLAYED_TIME,
    EVENT_LOG,
    RAW_BACKUP,
)


def named(name: str) -> JobPreset:
    """The job of this name; change single settings with ``dataclasses.replace``."""
    for preset in ALL_JOBS:
        if preset.name == name:
            return preset
    raise ValueError(f"no job {name!r}; there are {', '.join(preset.name for preset in ALL_JOBS)}")
