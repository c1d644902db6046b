"""Funnels: who goes through several steps in order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.sinks.versioned import checkpointed


def funnel(events: DataFrame, group: str, member: str, steps: Mapping[str, str]) -> DataFrame:
    """Members of each group, and how many reached each step; ``steps`` maps result columns to event types.

    A member reaches a step with an event of its type at or after the earliest time at
    which the step before was reached.  Taking the earliest time each time loses no one
    and needs no sorted timeline: a step is one join of its own events with those who got
    so far, and one aggregation.  Repeats and the order of arrival change nothing.
    """
    keys = [group, member]
    # All steps and the number of members read these rows; they are decoded once.
    events = checkpointed(events.select(*keys, "event_type", "event_time"))
    reached = None
    counts = _members(events, keys, "learners")
    for column, event_type in steps.items():
        own = events.where(F.col("event_type") == event_type)
        if reached is not None:
            own = own.join(reached, keys).where(F.col("event_time") >= F.col("since"))
        reached = own.groupBy(*keys).agg(F.min("event_time").alias("since"))
        counts = counts.join(_members(reached, keys, column), group, "left")
    return counts.na.fill(0, list(steps))


def _members(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return rows.select(*keys).distinct().groupBy(keys[0]).agg(F.count(F.lit(1)).alias(column))
