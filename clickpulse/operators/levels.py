"""How many intervals are open at each second, and where that number peaks.

Every interval adds 1 at its start and takes it away at its end; a running sum of
these changes gives the level.  A key's time is cut into spans: the sum runs inside
each span, and the spans' totals are summed up once more to tell where each one
starts.  So one key may hold all rows, and no task sums more than the distinct
seconds of a span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.playback import PLAY, with_next_second

SPAN_SECONDS = 3600


def interval_changes(start: Column, end: Column) -> Column:
    """The changes of one interval as an array; one without length only marks its start."""
    change = lambda second, amount: F.struct(second.cast("long").alias("event_second"), F.lit(amount).alias("change"))
    return F.when(end > start, F.array(change(start, 1), change(end, -1))).otherwise(F.array(change(start, 0)))


def running_levels(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``level`` of each key (never null) from every ``event_second`` with a ``change`` on."""
    # Both uses read this sum, so they share its shuffle.
    changes = changes.groupBy(*keys, "event_second").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("_span", F.floor(F.col("event_second") / SPAN_SECONDS))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = changes.groupBy(*keys, "_span").agg(F.sum("change").alias("_total"))
    spans = spans.select(*keys, "_span", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_span").orderBy("event_second").rowsBetween(Window.unboundedPreceding, 0)
    summed = changes.withColumn("_inside", F.sum("change").over(inside)).join(spans, [*keys, "_span"])
    return summed.select(*keys, "event_second", "change", (F.col("_before") + F.col("_inside")).cast("long").alias("level"))


def playing_intervals(video: DataFrame, *more: str) -> DataFrame:
    """Each entry of a learner's timeline in a course with ``next_second``, its own second if it does not play.

    The timeline runs over all partitions, by event second, partition and offset.  An entry
    plays until the next one; the last entry plays nothing.
    """
    viewer = ("course_id", "user_id")
    rows = video.select(*viewer, "partition", "offset", "event_second", "event_type", *more)
    linked = with_next_second(rows, viewer, ("event_second", "partition", "offset"))
    end = F.when(F.col("event_type") == PLAY, F.col("next_second"))
    return linked.withColumn("next_second", F.coalesce(end, F.col("event_second")))


def peak_concurrent_viewers(video: DataFrame) -> DataFrame:
    """Largest number of learners playing in the same second, and the first such second.

    One row per course and one, with a null course, for all courses together.
    """
    played = playing_intervals(video).select(
        "course_id", F.inline(interval_changes(F.col("event_second"), F.col("next_second")))
    )
    courses = F.array(
        F.struct(F.lit(False).alias("whole"), F.col("course_id").alias("course")),
        F.struct(F.lit(True).alias("whole"), F.lit("").alias("course")),
    )
    both = played.select(F.inline(courses), "event_second", "change")
    levels = running_levels(both, ("whole", "course"))
    peaks = levels.groupBy("whole", "course").agg(F.max(F.struct("level", (-F.col("event_second")).alias("before"))).alias("peak"))
    return peaks.select(
        F.when(~F.col("whole"), F.col("course")).alias("course_id"),
        F.col("peak.level").alias("peak_viewers"),
        F.when(F.col("peak.level") > 0, -F.col("peak.before")).alias("peak_second"),
    )


def stretches(covered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Longest unbroken stretches of seconds that the same number of intervals covers, at least one.

    ``covered`` has the intervals as ``start`` and ``end`` (excluded).  Returns
    ``from_second``, ``to_second`` and ``level`` per key.
    """
    changes = covered.select(*keys, F.inline(interval_changes(F.col("start"), F.col("end"))))
    # Where as many intervals end as start, a stretch goes on.
    levels = running_levels(changes, keys).where("change <> 0").select(*keys, "event_second", "level")
    linked = with_next_second(levels, keys, ("event_second",)).where("level > 0")
    return linked.select(*keys, F.col("event_second").alias("from_second"), F.col("next_second").alias("to_second"), "level")
