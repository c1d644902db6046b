from builders import payload, records_df
from clickpulse.operators.decode import ALL_MEMBERS
from clickpulse.plans.jobs import event_type_count_job
from clickpulse.sinks.versioned import held, path_exists
from clickpulse.streaming import jobs


def test_only_failing_records_are_held_with_their_payload(spark):
    # Made-up records; the second is cut off on purpose.
    checked = jobs.checked_records(records_df(spark, [(b"k", payload(), 0, 0, 0), (b"k", b'{"cut', 0, 1, 1)]), ALL_MEMBERS)
    assert sorted(tuple(r) for r in checked.select("offset", "reason", "value_text").collect()) == [(0, None, None), (1, "bad_json", '{"cut')]
    assert not {"key", "value", "json_ok", "user_id_text"} & set(checked.columns)


def test_held_rows_are_read_in_splits_and_removed_afterwards(spark):
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        with held(spark.range(200_000).selectExpr("id", "uuid() made_up").coalesce(1)) as rows:
            assert rows.rdd.getNumPartitions() > 10
            assert rows.count() == 200_000
            folder = rows.inputFiles()[0].rpartition("/")[0]
            assert path_exists(spark, folder)
        assert not path_exists(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_event_counts_are_taken_from_held_files(spark, small_dir, monkeypatch):
    seen, quarantine = [], jobs._quarantine

    def watched(checked, *rest):
        seen.append((checked.storageLevel.useMemory, len(checked.inputFiles()) > 0))
        quarantine(checked, *rest)

    monkeypatch.setattr(jobs, "_quarantine", watched)
    assert event_type_count_job(spark, small_dir).count() > 0
    assert set(seen) == {(False, True)}
