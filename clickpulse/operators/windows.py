"""Sliding-window metrics: exact distinct counts and row counts.

Windows are epoch-aligned ``[end - size, end)`` for every ``end`` that is a
multiple of ``slide``, so a row lies in ``size / slide`` windows.  Results
carry ``window_end`` as a TIMESTAMP; keys are passed in, so one helper serves
per-partition, per-course and all-partition forms.

Plans are written for large inputs:

* rows are first reduced to one per slide-sized pane and key (for distinct
  counts, per pane, key and value), partly before the shuffle;
* a pane adds to the windows from its own end on and leaves them one window
  length later, so it becomes two changes, however many windows cover it; a
  running sum of each key's changes gives the windows.

No group of raw rows is gathered in one place: the running sum sees at most two
changes per pane of a key, so its size grows with the time span, not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import duration_us, floor_to

ONE_MINUTE_EVERY_10S = ("1 minute", "10 seconds")
ONE_HOUR_EVERY_MINUTE = ("60 minutes", "1 minute")


def _sizes(size: str, slide: str) -> tuple[int, int, int]:
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    return size_us, slide_us, size_us // slide_us


def pane_micros(time_col: Column | str, slide: str) -> Column:
    """Start of the slide-sized pane holding each timestamp, in epoch micros."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return floor_to(F.unix_micros(col), duration_us(slide))


def window_end_array(pane_us: Column, size: str, slide: str) -> Column:
    """End (epoch micros) of every window covering a pane, ascending."""
    _, slide_us, count = _sizes(size, slide)
    first = pane_us + F.lit(slide_us)
    return F.sequence(first, first + F.lit((count - 1) * slide_us), F.lit(slide_us))


def explode_windows(
    df: DataFrame, pane_col: str, size: str, slide: str, out: str = "window_end"
) -> DataFrame:
    """One row per (input row, covering window); ``out`` is a TIMESTAMP."""
    ends = F.explode(window_end_array(F.col(pane_col), size, slide)).alias("_end_us")
    cols = [c for c in df.columns if c != pane_col]
    spread = df.select(ends, *cols)
    return spread.select(F.timestamp_micros("_end_us").alias(out), *cols)


def _running_totals(changes: DataFrame, keys: Sequence[str], slide: str, out: str) -> DataFrame:
    """Sum of ``_change`` up to every window end ``_end`` (epoch micros) where it is not zero.

    A total holds from one change to the next, so the ends between them are filled in.
    """
    step = F.lit(duration_us(slide))
    changes = changes.groupBy(*keys, "_end").agg(F.sum("_change").alias("_change")).where("_change <> 0")
    in_order = Window.partitionBy(*keys).orderBy("_end")
    totals = changes.select(
        *keys,
        "_end",
        F.lead("_end").over(in_order).alias("_next"),
        F.sum("_change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias(out),
    ).where(F.col(out) > 0)
    ends = F.explode(F.sequence(F.col("_end"), F.col("_next") - step, step)).alias("_end")
    return totals.select(ends, *keys, out).select(F.timestamp_micros("_end").alias("window_end"), *keys, out)


def windowed_distinct(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    value_col: str,
    size: str,
    slide: str,
    out: str = "user_count",
) -> DataFrame:
    """Exact number of distinct ``value_col`` per window and key.

    One row per window and key holding rows; empty windows give none.  A value counts
    from the end of its pane until one window length later or, if that comes first,
    until its next pane takes over.
    """
    size_us, slide_us, _ = _sizes(size, slide)
    panes = (
        df.select(pane_micros(time_col, slide).alias("_pane"), *keys, value_col)
        .where(F.col(value_col).isNotNull())
        .distinct()
    )
    following = F.lead("_pane").over(Window.partitionBy(*keys, value_col).orderBy("_pane"))
    until = F.least(F.col("_pane") + F.lit(size_us), following) + F.lit(slide_us)
    spans = panes.select(*keys, (F.col("_pane") + F.lit(slide_us)).alias("_from"), until.alias("_until"))
    return _running_totals(_changes(spans, keys, F.lit(1)), keys, slide, out)


def _changes(spans: DataFrame, keys: Sequence[str], amount: Column) -> DataFrame:
    """``amount`` added at ``_from`` and taken away again at ``_until``."""
    both = F.array(
        F.struct(F.col("_from").alias("_end"), amount.alias("_change")),
        F.struct(F.col("_until").alias("_end"), (-amount).alias("_change")),
    )
    return spans.select(*keys, F.inline(both))


def windowed_count(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: str,
    slide: str,
    out: str = "event_count",
) -> DataFrame:
    """Rows per window and key; repeats count."""
    size_us, slide_us, _ = _sizes(size, slide)
    panes = (
        df.select(pane_micros(time_col, slide).alias("_pane"), *keys)
        .groupBy("_pane", *keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    first = F.col("_pane") + F.lit(slide_us)
    spans = panes.select(*keys, "_rows", first.alias("_from"), (first + F.lit(size_us)).alias("_until"))
    return _running_totals(_changes(spans, keys, F.col("_rows")), keys, slide, out)


def windowed_sketch(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    value_col: str,
    size: str,
    slide: str,
    out: str = "approx_user_count",
    lg_config_k: int = 12,
) -> DataFrame:
    """Approximate distinct count per window and key from mergeable HLL sketches.

    A sketch is built once per pane and key, then the pane sketches of each
    window are merged, so memory per group is the sketch size (2^k bytes)
    however many users there are.
    """
    panes = (
        df.select(pane_micros(time_col, slide).alias("_pane"), *keys, value_col)
        .where(F.col(value_col).isNotNull())
        .groupBy("_pane", *keys)
        .agg(F.hll_sketch_agg(value_col, lg_config_k).alias("_sketch"))
    )
    spread = explode_windows(panes, "_pane", size, slide)
    merged = spread.groupBy("window_end", *keys).agg(
        F.hll_union_agg("_sketch", True).alias("_sketch")
    )
    return merged.select(
        "window_end",
        *keys,
        F.greatest(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(1.0)).alias(out),
    )


def latest_per_key(history: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """The value of the newest window per key, with that window's end.

    This is what an upserting job leaves in its store once it has seen the
    whole history: every key keeps the row of its largest ``window_end``.
    """
    newest = history.groupBy(*keys).agg(
        F.max_by(F.struct(value_col, "window_end"), "window_end").alias("_latest")
    )
    return newest.select(
        *keys,
        F.col("_latest")[value_col].alias(value_col),
        F.col("_latest")["window_end"].alias("window_end"),
    )
