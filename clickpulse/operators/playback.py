"""Viewer timelines and seconds of video played.

A viewer is (course_id, user_id, partition): sessions and videos do not
split a timeline.  A timeline is ordered by whole event second, then by
offset (the order the partition holds the messages in).  Walking it from the
stopped state, ``play_video`` (exactly, case-sensitive) starts or keeps
playback and any other type stops it; an interval still open at the end
closes at the viewer's own last event.  That walk reduces to:

    seconds played = sum over play_video entries of
                     (next entry's second - own second), 0 for the last entry

so a lone play scores 0, play followed by play keeps running, and a gap that
leaves the window is lost rather than clipped.  Exact copies of a row sit
next to each other in the order and add nothing.

Plans:

* **arrival-time windows, per viewer** (:func:`viewer_timelines`): the rows
  of a window are those that *arrived* in it, which need not be a contiguous
  run of the event-time order.  A viewer's rows are gathered and sorted once for
  all windows that end in the same hour (one window length), and each window
  picks its own from there, so a row is shuffled twice, not once per window.
* **arrival-time windows, per course** (:func:`course_played_time_arrival`):
  one ``lead`` per viewer, gains spread over window ranges, and only the
  windows where arrival order breaks the event order rebuilt row by row.
* **event-time windows and whole-history totals**: a window's rows are a
  contiguous run of the viewer's order, so ``lead`` runs once.  The viewer's
  order is split into hour buckets (a hot viewer spreads over many tasks) and
  the first row of the next bucket closes each bucket's last row.  A play's
  gap then counts in exactly the windows that hold both ends, a contiguous
  range of window ends, so contributions are pre-summed per range before the
  ranges are spread over windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import duration_us, floor_timestamp
from clickpulse.operators.windows import explode_windows, pane_micros
from clickpulse.sinks.versioned import checkpointed

PLAY = "play_video"
VIEWER = ("course_id", "user_id", "partition")
BUCKET_SECONDS = 3600


def _contribution(next_second: Column) -> Column:
    return F.when(
        F.col("event_type") == PLAY, F.coalesce(next_second - F.col("event_second"), F.lit(0))
    ).otherwise(F.lit(0))


def viewer_timelines(video: DataFrame, size: str, slide: str, time_col: str = "timestamp") -> DataFrame:
    """Per window and viewer: the ordered timeline and its first and last second."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    # Window ends are taken in spans of one window length, so a row's windows end in at most two.
    pane = pane_micros(time_col, slide)
    span = lambda end: F.floor(end / size_us).cast("long")
    rows = video.select(
        *VIEWER,
        F.struct("event_second", "offset", "event_type", pane.alias("_pane")).alias("_row"),
        F.explode(F.array_distinct(F.array(span(pane + slide_us), span(pane + size_us)))).alias("_span"),
    )
    gathered = rows.groupBy(*VIEWER, "_span").agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
    first = F.col("_span") * size_us
    ends = F.explode(F.sequence(first, first + F.lit(size_us - slide_us), F.lit(slide_us))).alias("_end")
    inside = F.filter("_rows", lambda row: (row["_pane"] < F.col("_end")) & (row["_pane"] >= F.col("_end") - size_us))
    windows = gathered.select(*VIEWER, "_rows", ends).select(*VIEWER, "_end", inside.alias("_inside"))
    events = F.transform(
        "_inside",
        lambda e: F.struct(
            e["event_second"].alias("event_second"),
            e["event_type"].alias("event_type"),
            e["offset"].alias("offset"),
        ),
    )
    return windows.where(F.size("_inside") > 0).select(
        F.timestamp_micros("_end").alias("window_end"),
        *VIEWER,
        F.element_at("_inside", 1)["event_second"].alias("first_second"),
        F.element_at("_inside", -1)["event_second"].alias("last_second"),
        F.size("_inside").cast("long").alias("event_count"),
        events.alias("events"),
    )


def viewer_played_time(
    video: DataFrame, size: str, slide: str, time_col: str = "timestamp"
) -> DataFrame:
    """Seconds played per arrival window and viewer, 0 included."""
    timelines = viewer_timelines(video, size, slide, time_col)
    gains = F.zip_with(
        "events",
        F.slice("events", F.lit(2), F.size("events")),
        lambda a, b: F.when(a["event_type"] == PLAY, F.coalesce(b["event_second"] - a["event_second"], F.lit(0))).otherwise(F.lit(0)),
    )
    played = F.aggregate(gains, F.lit(0).cast("long"), lambda total, gain: total + gain)
    return timelines.select("window_end", *VIEWER, played.alias("play_time"))


def with_next_second(rows: DataFrame, viewer: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``next_second``: the event second of the following row of the viewer.

    ``order`` must start with ``event_second``.  The order is cut into hour
    buckets of event second; ``lead`` runs inside each bucket and the first
    second of the next non-empty bucket closes each bucket's last row.  The
    per-bucket table has one row per viewer and hour, so even a viewer that
    sends a large share of all rows is spread over many tasks.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col("event_second") / BUCKET_SECONDS)).repartition(*viewer, "_bucket")
    inner = Window.partitionBy(*viewer, "_bucket").orderBy(*order)
    # The first row with all its columns: so both uses read the same shuffle, and rows are decoded once.
    others = [c for c in rows.columns if c not in (*viewer, *order)]
    firsts = bucketed.groupBy(*viewer, "_bucket").agg(F.min(F.struct(*order, *others))["event_second"].alias("_first"))
    bucketed = bucketed.withColumn("_next", F.lead("event_second").over(inner))
    following = Window.partitionBy(*viewer).orderBy("_bucket")
    firsts = firsts.select(*viewer, "_bucket", F.lead("_first").over(following).alias("_next_bucket_first"))
    joined = bucketed.join(firsts, [*viewer, "_bucket"], "left")
    return joined.withColumn(
        "next_second", F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    ).drop("_next", "_next_bucket_first", "_bucket")


def with_successor(rows: DataFrame, viewer: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add the viewer's following row and how the rest of the timeline arrived.

    Adds ``next_second`` and ``next_pane`` (event second and arrival pane of
    the row that follows in ``order``) and ``next_after_min``: the smallest
    arrival pane among the rows after that successor.  ``rows`` needs
    ``event_second`` (first in ``order``) and ``_pane``.  As in
    :func:`with_next_second`, the order is cut into hour buckets so a busy
    viewer is spread over many tasks; a small per-(viewer, hour) table carries
    the first row and the smallest pane of the later hours.  Exact copies
    (same viewer and order key) are dropped.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col("event_second") / BUCKET_SECONDS))
    # Exact copies of a message sit at the same place in the order and would
    # make "the following row" ambiguous; they never change seconds played,
    # so one of each is kept.  Partitioning by (viewer, bucket) first lets the
    # de-duplication and the windows below share one shuffle.
    bucketed = bucketed.repartition(*viewer, "_bucket").dropDuplicates([*viewer, "_bucket", *order])
    inner = Window.partitionBy(*viewer, "_bucket").orderBy(*order)
    # One pass over each (viewer, hour): the smallest pane after this row,
    # the successor's second and pane, and the smallest pane after the
    # successor (frame rows 2.. onward).
    bucketed = bucketed.select(
        "*",
        F.min("_pane").over(inner.rowsBetween(1, Window.unboundedFollowing)).alias("_in_after_min"),
        F.min("_pane").over(inner.rowsBetween(2, Window.unboundedFollowing)).alias("_succ_after_min"),
        F.lead("event_second").over(inner).alias("_succ_second"),
        F.lead("_pane").over(inner).alias("_succ_pane"),
    )

    buckets = bucketed.groupBy(*viewer, "_bucket").agg(
        F.min("_pane").alias("_bucket_min"),
        F.min_by(
            F.struct(F.col("event_second").alias("s"), F.col("_pane").alias("p"), F.col("_in_after_min").alias("m")),
            F.struct(*order),
        ).alias("_first"),
    )
    following = Window.partitionBy(*viewer).orderBy("_bucket")
    buckets = buckets.withColumn(
        "_later_min", F.min("_bucket_min").over(following.rowsBetween(1, Window.unboundedFollowing))
    )
    first_row = F.struct(
        F.col("_first")["s"].alias("s"),
        F.col("_first")["p"].alias("p"),
        F.least(F.col("_first")["m"], F.col("_later_min")).alias("m"),
    )
    buckets = buckets.select(
        *viewer, "_bucket", "_later_min", F.lead(first_row).over(following).alias("_next_first")
    )

    # The last row of an hour takes the first row of the next non-empty hour.
    joined = bucketed.join(buckets, [*viewer, "_bucket"], "left")
    in_bucket = F.col("_succ_second").isNotNull()
    return joined.select(
        *[c for c in rows.columns],
        F.when(in_bucket, F.col("_succ_second")).otherwise(F.col("_next_first")["s"]).alias("next_second"),
        F.when(in_bucket, F.col("_succ_pane")).otherwise(F.col("_next_first")["p"]).alias("next_pane"),
        F.when(in_bucket, F.least("_succ_after_min", "_later_min"))
        .otherwise(F.col("_next_first")["m"])
        .alias("next_after_min"),
    )


def course_played_time_arrival(
    video: DataFrame,
    size: str = "60 minutes",
    slide: str = "1 minute",
    keys: Sequence[str] = ("course_id", "partition"),
    time_col: str = "timestamp",
) -> DataFrame:
    """Seconds played per arrival window and ``keys``, without copying rows into windows.

    Exact for any arrival order.  Windows are numbered by the pane (slide)
    they end at; a row arriving in pane ``p`` lies in windows ``p+1 .. p+n``.
    For a play row ``a`` with successor ``s`` (next row of the viewer in
    event order):

    * in the windows that hold both, ``a`` scores ``s``'s second minus its
      own: a contiguous range of windows, so gains are pre-summed per range
      and spread once;
    * in windows holding ``a`` but not ``s``, ``a`` scores only if a row later
      than ``s`` arrived inside such a window.  When ``s`` arrived in ``a``'s
      pane, or later than ``a`` and no earlier than every row after it, that
      cannot happen.  Otherwise ``a`` is *out of order* and those windows
      are rebuilt exactly: their member rows are fetched with a join on
      (viewer, arrival hour) and ordered with ``lead``, as the copying plan
      would, but only for those windows.

    Arrival order mostly follows event order, so almost all gains take the
    first route; the result is the same as summing :func:`viewer_played_time`.
    """
    slide_us = duration_us(slide)
    panes = duration_us(size) // slide_us
    rows = video.select(
        *VIEWER,
        "event_second",
        "offset",
        "event_type",
        F.floor(F.unix_micros(time_col) / F.lit(slide_us)).cast("long").alias("_pane"),
    )

    linked = with_successor(rows, VIEWER, ("event_second", "offset"))
    play = (F.col("event_type") == PLAY) & F.col("next_second").isNotNull()
    ordered_tail = (F.col("next_pane") > F.col("_pane")) & (
        F.col("next_after_min").isNull() | (F.col("next_after_min") >= F.col("next_pane"))
    )
    out_of_order = play & (F.col("next_pane") != F.col("_pane")) & ~ordered_tail
    # Every branch below reads the linked rows; write them once.
    flagged = checkpointed(
        linked.withColumn("_play", F.coalesce(play, F.lit(False))).withColumn(
            "_out_of_order", F.coalesce(out_of_order, F.lit(False))
        )
    )

    # Windows that hold rows, from the distinct (pane, key) pairs.
    present = flagged.select("_pane", *keys).distinct()
    present = present.select(
        F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + panes)).alias("_end"), *keys
    ).distinct()

    # Gains in the windows that hold a play and its successor.
    lo = F.greatest("_pane", "next_pane") + 1
    hi = F.least("_pane", "next_pane") + panes
    ranges = (
        flagged.where("_play")
        .select(*keys, lo.alias("_lo"), hi.alias("_hi"), (F.col("next_second") - F.col("event_second")).alias("_gain"))
        .where(F.col("_lo") <= F.col("_hi"))
        .groupBy(*keys, "_lo", "_hi")
        .agg(F.sum("_gain").alias("_gain"))
    )
    direct = (
        ranges.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_end"), "_gain")
        .groupBy("_end", *keys)
        .agg(F.sum("_gain").alias("_direct"))
    )

    # Out-of-order plays: the windows holding them but not their successor.
    broken_lo = F.when(
        F.col("next_pane") > F.col("_pane"), F.col("_pane") + 1
    ).otherwise(F.greatest(F.col("_pane") + 1, F.col("next_pane") + panes + 1))
    broken_hi = F.when(
        F.col("next_pane") > F.col("_pane"), F.least(F.col("next_pane"), F.col("_pane") + panes)
    ).otherwise(F.col("_pane") + panes)
    dirty = (
        flagged.where("_out_of_order")
        .select(*VIEWER, broken_lo.alias("_lo"), broken_hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(*VIEWER, F.explode(F.sequence("_lo", "_hi")).alias("_end"))
        .distinct()
    )
    # A window covers panes end-n .. end-1, which touch at most two buckets of
    # n panes; members are joined per (viewer, bucket), so each row meets at
    # most 2n windows however busy its viewer is.
    dirty_buckets = dirty.select(
        *VIEWER,
        "_end",
        F.explode(
            F.array_distinct(
                F.array(
                    F.floor((F.col("_end") - panes) / panes), F.floor((F.col("_end") - 1) / panes)
                )
            )
        ).alias("_hb"),
    )
    members = (
        flagged.withColumn("_hb", F.floor(F.col("_pane") / panes))
        .join(dirty_buckets, [*VIEWER, "_hb"])
        .where((F.col("_pane") >= F.col("_end") - panes) & (F.col("_pane") <= F.col("_end") - 1))
    )
    in_window = Window.partitionBy("_end", *VIEWER).orderBy("event_second", "offset")
    successor_outside = (F.col("next_pane") < F.col("_end") - panes) | (F.col("next_pane") > F.col("_end") - 1)
    rebuilt = members.select(
        "_end",
        *keys,
        F.when(
            F.col("_out_of_order") & successor_outside,
            F.coalesce(F.lead("event_second").over(in_window) - F.col("event_second"), F.lit(0)),
        )
        .otherwise(F.lit(0))
        .alias("_gain"),
    )
    repaired = rebuilt.groupBy("_end", *keys).agg(F.sum("_gain").alias("_repaired"))

    totals = present.join(direct, ["_end", *keys], "left").join(repaired, ["_end", *keys], "left")
    return totals.select(
        F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
        *keys,
        (F.coalesce("_direct", F.lit(0)) + F.coalesce("_repaired", F.lit(0))).cast("long").alias("play_time"),
    )


def learner_played_time(video: DataFrame) -> DataFrame:
    """Seconds played per (course, learner) over the whole history, all partitions together.

    The timeline is ordered by event second, then partition, then offset.
    """
    viewer = ("course_id", "user_id")
    rows = video.select(*viewer, "partition", "offset", "event_second", "event_type")
    scored = with_next_second(rows, viewer, ("event_second", "partition", "offset"))
    return scored.groupBy(*viewer).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(_contribution(F.col("next_second"))).cast("long").alias("play_time"),
    )


def course_played_time_by_event_time(
    video: DataFrame,
    size: str = "60 minutes",
    slide: str = "1 minute",
    keys: Sequence[str] = ("course_id", "partition"),
) -> DataFrame:
    """Seconds played per event-time window and ``keys``; every window with rows appears.

    ``video`` needs ``event_time`` (TIMESTAMP) besides the decoded columns.
    """
    size_s, slide_s = duration_us(size) // 1_000_000, duration_us(slide) // 1_000_000

    # Windows holding rows, from per-pane key sets.
    panes = video.select(pane_micros("event_time", slide).alias("_pane"), *keys).distinct()
    present = explode_windows(panes, "_pane", size, slide).distinct()

    # A play's gap counts in the windows that hold both it and its successor.  Windows go by
    # seconds rounded down; event seconds before 1970 are rounded up.
    second = F.floor(F.unix_millis("event_time") / 1000).alias("_pane")
    scored = with_successor(video.select(*VIEWER, "offset", "event_second", "event_type", second), VIEWER, ("event_second", "offset"))
    gains = scored.where((F.col("event_type") == PLAY) & F.col("next_second").isNotNull())
    lo = (F.floor(F.greatest("_pane", "next_pane") / slide_s) + 1) * slide_s
    hi = F.floor((F.least("_pane", "next_pane") + size_s) / slide_s) * slide_s
    ranges = (
        gains.select(*keys, lo.alias("_lo"), hi.alias("_hi"), (F.col("next_second") - F.col("event_second")).alias("_gain"))
        .where(F.col("_lo") <= F.col("_hi"))
        .groupBy(*keys, "_lo", "_hi")
        .agg(F.sum("_gain").alias("_gain"))
    )
    spread = ranges.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.lit(slide_s))).alias("_end"),
        "_gain",
    )
    totals = spread.groupBy("_end", *keys).agg(F.sum("_gain").alias("_gain")).select(
        F.timestamp_seconds("_end").alias("window_end"), *keys, "_gain"
    )
    return present.join(totals, ["window_end", *keys], "left").select(
        "window_end", *keys, F.coalesce("_gain", F.lit(0)).cast("long").alias("play_time")
    )


def hourly_played_time(video: DataFrame, keys: Sequence[str] = ("course_id",), time_col: str = "timestamp") -> DataFrame:
    """Seconds played per arrival hour and ``keys``; timelines are per hour and viewer."""
    rows = video.select(
        floor_timestamp(time_col, "1 hour").alias("hour_start"), *VIEWER, "event_second", "offset", "event_type"
    )
    order = Window.partitionBy("hour_start", *VIEWER).orderBy("event_second", "offset")
    scored = rows.withColumn("_gain", _contribution(F.lead("event_second").over(order)))
    return scored.groupBy("hour_start", *keys).agg(F.sum("_gain").cast("long").alias("play_time"))
