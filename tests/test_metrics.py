import collections
import datetime as dt

import pytest

import brute
from clickpulse.plans import metrics
from clickpulse.plans.tables import COURSE_RECORDS, USER_RECORDS, records

UTC = dt.timezone.utc
MINUTE, HOUR, TEN_S = 60_000_000, 3_600_000_000, 10_000_000


def us(ts):
    return brute.micros_of(ts.replace(tzinfo=UTC))


def valid_rows(spark, base, table, members=brute.MEMBERS):
    out = []
    for r in records(spark, base, table).collect():
        typed, _, _ = brute.check(r["value"], members)
        if typed is not None:
            out.append((typed, r["partition"], us(r["timestamp"])))
    return out


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_active_users_windows(spark, base):
    rows = valid_rows(spark, base, USER_RECORDS, ("user_id",))
    sets = collections.defaultdict(set)
    for typed, partition, ts in rows:
        for end in brute.window_ends(ts, MINUTE, TEN_S):
            sets[(end, partition)].add(typed["user_id"])
    got = {(us(r["window_end"]), r["partition"]): (r["tof"], r["user_count"]) for r in metrics.active_users_windows(spark, base).collect()}
    assert got == {k: (1, len(v)) for k, v in sets.items()}


def test_event_type_count_in_course_windows(spark, base):
    rows = valid_rows(spark, base, COURSE_RECORDS)
    counts = collections.Counter()
    for typed, partition, ts in rows:
        for end in brute.window_ends(ts, HOUR, MINUTE):
            counts[(end, typed["course_id"], typed["event_type"], partition)] += 1
    got = {
        (us(r["window_end"]), r["course_id"], r["event_type"], r["partition"]): r["event_count"]
        for r in metrics.event_type_count_in_course_windows(spark, base).collect()
    }
    assert got == dict(counts)


def test_totals_and_partition_sums(spark, base):
    rows = valid_rows(spark, base, COURSE_RECORDS)
    total, per_partition = collections.defaultdict(set), collections.defaultdict(set)
    for typed, partition, ts in rows:
        for end in brute.window_ends(ts, MINUTE, TEN_S):
            total[(end, typed["course_id"])].add(typed["user_id"])
            per_partition[(end, typed["course_id"], partition)].add(typed["user_id"])
    sums = collections.Counter()
    for (end, course, _), users in per_partition.items():
        sums[(end, course)] += len(users)
    got = {
        (us(r["window_end"]), r["course_id"]): (r["user_count"], r["partition_sum"])
        for r in metrics.active_users_in_course_total(spark, base).collect()
    }
    assert got == {k: (len(v), sums[k]) for k, v in total.items()}


def test_event_time_windows(spark, base):
    rows = valid_rows(spark, base, COURSE_RECORDS)
    counts = collections.Counter()
    for typed, partition, _ in rows:
        for end in brute.window_ends(brute.micros_of(typed["event_time"]), HOUR, MINUTE):
            counts[(end, typed["event_type"], partition)] += 1
    got = {
        (us(r["window_end"]), r["event_type"], r["partition"]): r["event_count"]
        for r in metrics.event_type_count_by_event_time(spark, base).collect()
    }
    assert got == dict(counts)


def test_approx_counts_within_bounds(spark, base):
    exact = {(r["window_end"], r["course_id"], r["partition"]): r["user_count"] for r in metrics.active_users_in_course_windows(spark, base).collect()}
    approx = {(r["window_end"], r["course_id"], r["partition"]): r["approx_user_count"] for r in metrics.active_users_in_course_approx(spark, base).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.1 * v)
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= 0.3 * v and approx[k] >= 1 for k, v in exact.items())


def test_traffic_share_and_reach(spark, base):
    rows = valid_rows(spark, base, COURSE_RECORDS)
    per_course = collections.Counter(t["course_id"] for t, _, _ in rows)
    learners = collections.defaultdict(set)
    for t, _, _ in rows:
        learners[t["course_id"]].add(t["user_id"])
    share = {r["course_id"]: (r["rows"], r["share"]) for r in metrics.course_traffic_share(spark, base).collect()}
    assert {k: v[0] for k, v in share.items()} == dict(per_course)
    assert abs(sum(v[1] for v in share.values()) - 1.0) < 1e-9
    reach = {r["course_id"]: r["approx_learners"] for r in metrics.course_reach_approx(spark, base).collect()}
    assert all(abs(reach[c] - len(u)) <= 0.2 * len(u) for c, u in learners.items())


def test_partition_approx_counts_within_bounds(spark, base):
    exact = {(r["window_end"], r["partition"]): r["user_count"] for r in metrics.active_users_windows(spark, base).collect()}
    approx = {(r["window_end"], r["partition"]): r["approx_user_count"] for r in metrics.active_users_approx(spark, base).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.1 * v)
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= 0.3 * v and approx[k] >= 1 for k, v in exact.items())


def test_user_topic_totals(spark, base):
    rows = valid_rows(spark, base, USER_RECORDS, ("user_id",))
    total, per_partition = collections.defaultdict(set), collections.defaultdict(set)
    for typed, partition, ts in rows:
        for end in brute.window_ends(ts, MINUTE, TEN_S):
            total[end].add(typed["user_id"])
            per_partition[(end, partition)].add(typed["user_id"])
    sums = collections.Counter()
    for (end, _), users in per_partition.items():
        sums[end] += len(users)
    got = {us(r["window_end"]): (r["user_count"], r["partition_sum"]) for r in metrics.active_users_total(spark, base).collect()}
    assert got == {k: (len(v), sums[k]) for k, v in total.items()}
