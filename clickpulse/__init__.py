"""clickpulse: clickstream analytics for an online-course platform on Apache Spark.

The platform's producers publish learner actions as JSON messages on three
topics (course-keyed, user-keyed and video-player actions).  This package
turns captured or live messages into validated, typed events and computes the
platform's metrics with plain DataFrame plans:

* exact active users per one-minute window sliding every 10 s,
* event counts per type over one-hour windows sliding every minute,
* seconds of video played, from each viewer's play/stop timeline,

each per topic partition, per course, or over all partitions, placed either by
arrival time (as the running jobs do) or by event time.  Results are kept as
latest-value tables beside a typed event log and a raw text archive, and the
same functions drive Structured Streaming jobs with checkpoints.

Sub-packages:

``sources``    record readers (captured tables, file streams, Kafka options)
``functions``  column expressions: UTF-8 repair, strict JSON access, id and time parsing
``operators``  DataFrame -> DataFrame building blocks (decode, windows, playback, ...)
``sinks``      latest-value store, event table and text archive writers
``streaming``  the long-running jobs and streaming metric queries
``plans``      ready-made queries over a folder of captured tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
