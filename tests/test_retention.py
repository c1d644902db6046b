"""Dropout risks: which pairs they cover, how good they are, and that they do not look ahead."""

import datetime as dt

import brute
import pytest
from pyspark.sql import functions as F

from clickpulse.functions.time import HOUR_US
from clickpulse.operators import decode, retention
from clickpulse.plans import audience
from clickpulse.plans.tables import COURSE_RECORDS, records


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_risks_cover_all_learners_and_beat_the_number_of_events(spark, data_root, which):
    base = f"{data_root}/{which}"
    rows = records(spark, base, COURSE_RECORDS).collect()
    moment = max(row["timestamp"] for row in rows) - dt.timedelta(hours=1)
    before, after = {}, set()
    for row in rows:
        typed, _, _ = brute.check(row["value"])
        if typed:
            pair = (typed["course_id"], typed["user_id"])
            if row["timestamp"] < moment:
                before[pair] = before.get(pair, 0) + 1
            else:
                after.add(pair)
    found = audience.dropout_risk(spark, base)
    kept = {(r["course_id"], r["user_id"]): (r["risk"], r["returned"]) for r in found.collect()}
    assert {pair: returned for pair, (_, returned) in kept.items()} == {pair: pair in after for pair in before}
    assert all(0 <= risk <= 1 for risk, _ in kept.values())

    def ranked(score):
        away = [score(pair) for pair in before if pair not in after]
        back = [score(pair) for pair in before if pair in after]
        return sum((a > b) + (a == b) / 2 for a in away for b in back[:2000]) / (len(away) * len(back[:2000]))

    quality = retention.quality(found)
    by_events = ranked(lambda pair: -before[pair])
    assert quality.ranked > by_events and quality.off < 0.05
    if which == "sf0.001":
        assert quality.ranked == pytest.approx(ranked(lambda pair: kept[pair][0]))


def test_later_events_change_no_risk(spark, small_dir):
    events = decode.decode_events(records(spark, small_dir, COURSE_RECORDS)).select("course_id", "user_id", "timestamp").cache()
    moment = events.agg(F.max(F.unix_micros("timestamp"))).first()[0] - HOUR_US
    found = []
    for seen in (events, events.where(F.unix_micros("timestamp") < moment).repartition(7)):
        risks = retention.dropout_risk(retention.activity(seen, moment), retention.fit_dropout(seen, moment))
        found.append({(r["course_id"], r["user_id"]): r["risk"] for r in risks.collect()})
    assert found[0].keys() == found[1].keys() and all(found[0][k] == pytest.approx(found[1][k], abs=1e-6) for k in found[0])
    assert retention.fit_dropout(events.limit(0), moment) is None
