"""Which learners of a course are about to stay away.

A model learns from an earlier moment what the activity before it says about the time
after it, and is then applied to a later moment.  It sees activity up to that moment
only.  Everything is counted per learner and course, and the model holds one weight
for each feature, so nothing grows with the data but Spark's own aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import HOUR_US

LEARNER = ["course_id", "user_id"]
#: Spans before the moment whose events are counted, in microseconds.
RECENT = {"quarter": HOUR_US // 4, "hour": HOUR_US, "three_hours": 3 * HOUR_US}
FEATURES = ["events", "silence", "known_for", "user_events", "user_silence", *RECENT]


def activity(events: DataFrame, moment: int) -> DataFrame:
    """Features of every learner of a course from the ``events`` that arrived before ``moment`` (epoch micros)."""
    arrival = F.unix_micros("timestamp")
    before = events.where(arrival < moment).select(*LEARNER, (F.lit(moment) - arrival).alias("age"))
    recent = [F.count_if(F.col("age") <= span).alias(name) for name, span in RECENT.items()]
    own = before.groupBy(*LEARNER).agg(F.count(F.lit(1)).alias("events"), F.min("age").alias("silence"), F.max("age").alias("known_for"), *recent)
    user = own.groupBy("user_id").agg(F.sum("events").alias("user_events"), F.min("silence").alias("user_silence"))
    found = own.join(user, "user_id")
    seconds = ("silence", "known_for", "user_silence")
    return found.select(*LEARNER, *[F.log1p(F.col(c) / 1e6 if c in seconds else F.col(c)).alias(c) for c in FEATURES])


def with_return(learners: DataFrame, events: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """``learners`` with ``returned``: whether an event of theirs arrived from ``start`` on, before ``end`` if given."""
    arrival = F.unix_micros("timestamp")
    later = events.where((arrival >= start) & (arrival < end if end is not None else F.lit(True)))
    later = later.select(*LEARNER).distinct().withColumn("returned", F.lit(True))
    return learners.join(later, LEARNER, "left").withColumn("returned", F.coalesce("returned", F.lit(False)))


def fit_dropout(events: DataFrame, moment: int, ahead: int = HOUR_US) -> PipelineModel | None:
    """A model of staying away for ``ahead`` microseconds, from what arrived before ``moment``; None if nothing did by then."""
    known = with_return(activity(events, moment - ahead), events, moment - ahead, moment)
    known = known.withColumn("away", (~F.col("returned")).cast("double")).persist()
    try:
        if known.isEmpty():
            return None
        # Sums over rows depend on their order in the last digits only; few rounds keep them there.
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="away", regParam=1e-3, maxIter=50)]
        return Pipeline(stages=steps).fit(known)
    finally:
        known.unpersist()


def dropout_risk(learners: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``learners`` with their ``risk``; one half without a model."""
    if model is None:
        return learners.withColumn("risk", F.lit(0.5))
    kept = [c for c in learners.columns if c not in FEATURES]
    return model.transform(learners).select(*kept, F.round(vector_to_array("probability")[1], 9).alias("risk"))


@dataclass(frozen=True)
class Quality:
    """How often a learner who stays away has the higher risk than one who returns, and how far the mean risk is off."""

    ranked: float
    off: float


def quality(risks: DataFrame) -> Quality:
    """Quality of ``risk`` against ``returned``."""
    known = risks.select("risk", (~F.col("returned")).cast("double").alias("label"))
    ranked = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(known)
    risk, away = known.agg(F.avg("risk"), F.avg("label")).first()
    return Quality(ranked, abs(risk - away))
