"""Epoch-aligned time arithmetic on microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US


def duration_us(text: str) -> int:
    """'10 seconds', '1 minute', '60 minutes', '1 hour' -> microseconds."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": SECOND_US, "minute": MINUTE_US, "hour": HOUR_US, "millisecond": 1000}[unit]
    return int(amount) * scale


def floor_to(micros: Column, step_us: int) -> Column:
    """Round epoch microseconds down to a multiple of ``step_us`` (also before 1970)."""
    return micros - F.pmod(micros, F.lit(step_us))


def floor_timestamp(ts: Column | str, step: str) -> Column:
    """A timestamp rounded down to an epoch-aligned step, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(floor_to(F.unix_micros(col), duration_us(step)))
