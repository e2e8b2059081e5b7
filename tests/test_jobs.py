"""The batch jobs end to end, as the command line runs them."""

from __future__ import annotations

from login_watch import cli
from login_watch.operators import detect, records
from login_watch.plans import backfill, sinks, wire_job
from login_watch.sources import tables
from tests.conftest import assert_same_rows, sf_dir


def test_backfill_job_writes_both_outputs_and_reruns_in_place(spark, scratch):
    root = sf_dir("sf0.001")
    cli.main(["backfill", "--tables", root, "--out", scratch, "--batch-id", "3"])
    cli.main(["backfill", "--tables", root, "--out", scratch, "--batch-id", "3"])
    want = detect.run_detect_unknown_ips(spark, root).collect()
    for sink in ("alerts", "known_ips"):
        got = spark.read.parquet(f"{scratch}/{sink}").select("seq", "ts", "user_id", "ip", "result")
        assert_same_rows(got.collect(), want)


def test_wire_job_writes_quarantine_and_alerts(spark, scratch):
    root = sf_dir("odd")
    cli.main(["wire", "--tables", root, "--out", scratch])
    records_, rejected = wire_job.detect_unknown_ips_from_wire(tables.wire(spark, root))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == rejected.count()
    got = spark.read.parquet(f"{scratch}/alerts").select("seq", "user_id").collect()
    assert sorted(((r.seq, r.user_id) for r in got), key=repr) == sorted(
        ((r.offset, r.user_id) for r in records_.collect()), key=repr
    )


def test_wire_batches_keep_their_own_quarantine_and_partition(spark, scratch):
    capture = tables.wire(spark, sf_dir("odd"))
    out = [f"{scratch}/{name}" for name in ("alerts", "known_ips", "quarantine")]
    wire_job.run_wire_job(capture, *out, batch_id=0)
    wire_job.run_wire_job(capture, *out, batch_id=1)
    per_batch = {x.batch_id: x["count"] for x in spark.read.parquet(out[2]).groupBy("batch_id").count().collect()}
    assert set(per_batch) == {0, 1} and per_batch[0] == per_batch[1] > 0
    assert spark.read.parquet(out[0]).filter("partition is null").count() == 0


def test_rerun_without_alerts_empties_its_batch(spark, scratch):
    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    out = [f"{scratch}/alerts", f"{scratch}/known_ips"]
    backfill.run_backfill(a, r, *out, batch_id=1)
    backfill.run_backfill(a, r, *out, batch_id=2)
    backfill.run_backfill(a.limit(0), r, *out, batch_id=2)
    for path in out:
        assert [x.batch_id for x in sinks.read_sink(spark, path).select("batch_id").distinct().collect()] == [1]


def test_backfill_creates_the_store_of_incremental_runs(spark, scratch):
    root = sf_dir("sf0.001")
    store = f"{scratch}/pairs"
    cli.main(["backfill", "--tables", root, "--out", scratch, "--store", store])
    cli.main(["incremental", "--tables", root, "--store", store, "--out", scratch, "--batch-id", "1"])
    assert {x.batch_id for x in sinks.read_sink(spark, f"{scratch}/alerts").collect()} == {0}


def test_audit_is_off_unless_enabled(spark):
    from pyspark.sql import Observation

    root = sf_dir("sf0.001")
    a, r = tables.attempts(spark, root), tables.registrations(spark, root)
    assert records.audit_input_records(a, r).count() == 0
    obs = Observation("audit")
    lines = records.audit_input_records(a, r, enabled=True, observation=obs)
    n = lines.count()
    counts = obs.get
    assert counts["attempts"] + counts["known_ips"] == n
    assert counts["attempts"] == a.select("seq").distinct().count()
