import json

from clickpulse.plans.jobs import resume_positions
from clickpulse.plans.tables import COURSE_RECORDS
from clickpulse.sources.kafka import kafka_options, resume_options
from clickpulse.streaming.presets import ALL_JOBS, EVENT_LOG


def test_kafka_options_for_each_job(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "broker-a:9092,broker-b:9092")
    for job in ALL_JOBS:
        options = kafka_options(job.topic, starting=job.reset, group_id=job.group_id, max_offsets_per_trigger=10_000)
        assert options["subscribe"] == job.topic
        assert options["startingOffsets"] == job.reset
        assert options["kafka.bootstrap.servers"] == "broker-a:9092,broker-b:9092"
        assert options["kafka.group.id"] == job.group_id
        assert options["maxOffsetsPerTrigger"] == "10000"


def test_resume_positions_become_starting_offsets(spark, small_dir):
    starts = resume_positions(spark, small_dir, EVENT_LOG, COURSE_RECORDS)
    options = resume_options(starts, EVENT_LOG.topic, bootstrap_servers="broker:9092")
    parsed = json.loads(options["startingOffsets"])
    assert list(parsed) == [EVENT_LOG.topic]
    expected = {str(r["partition"]): r["start_offset"] for r in starts.collect()}
    assert parsed[EVENT_LOG.topic] == expected
