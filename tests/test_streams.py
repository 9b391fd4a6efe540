"""Streaming jobs resume from their checkpoint without losing or double-counting rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stocktake.operators import audit
from stocktake.sources.schemas import DESCRIBE_ERRORS
from stocktake.sources.tables import read_table
from stocktake.streaming import jobs as streams
from tests.helpers import T0, describe, log, replies


def _rows(df):
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*sorted(df.columns)))).collect())


def test_restart_picks_up_only_new_files(spark, base, scratch_dir):
    log = read_table(spark, base, "migration_log")
    src = os.path.join(scratch_dir, "log_stream")
    # Split the log by batch parity to make two arrival waves, the second holding late, older batches.
    log.where(F.col("batch_id") % 2 == 1).write.parquet(os.path.join(src, "wave=1"))
    sink, ck = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck")
    first = streams.run_to_sink(streams.batch_status_counts(streams.read_stream(spark, src + "/*", "migration_log")),
                                sink, ck, is_path=True)
    assert first.count() > 0
    log.where(F.col("batch_id") % 2 == 0).write.parquet(os.path.join(src, "wave=2"))
    again = streams.run_to_sink(streams.batch_status_counts(streams.read_stream(spark, src + "/*", "migration_log")),
                                sink, ck, is_path=True)
    assert _rows(again) == _rows(streams.batch_status_counts(log))
    # A third start with nothing new leaves the result as it is.
    same = streams.run_to_sink(streams.batch_status_counts(streams.read_stream(spark, src + "/*", "migration_log")),
                               sink, ck, is_path=True)
    assert _rows(same) == _rows(again)


def test_latest_status_ignores_arrival_order(spark, base, scratch_dir):
    log = read_table(spark, base, "migration_log")
    src = os.path.join(scratch_dir, "late")
    log.where(F.col("batch_id") > 800).write.parquet(os.path.join(src, "a"))
    log.where(F.col("batch_id") <= 800).write.parquet(os.path.join(src, "b"))
    out = streams.run_to_sink(streams.latest_status_state(streams.read_stream(spark, src + "/*", "migration_log")),
                              os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ck"), is_path=True)
    assert _rows(out) == _rows(audit.latest_status(log))


def test_upserts_go_on_after_a_restart_and_touch_few_buckets(spark, base, scratch_dir):
    log = read_table(spark, base, "migration_log")
    src, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("src", "state", "checkpoint"))
    one = log.groupBy("source_table").count().orderBy("count", "source_table").first()[0]
    late = F.col("source_table") == one
    log.where(~late).coalesce(1).write.parquet(os.path.join(src, "wave=1"))

    def run(job):
        rows = streams.read_stream(spark, src + "/*", "migration_log")
        return streams.run_upserts(rows, job, target, checkpoint)

    assert _rows(run(streams.LATEST_STATUS)) == _rows(audit.latest_status(log.where(~late)))
    log.where(late).coalesce(1).write.parquet(os.path.join(src, "wave=2"))
    assert _rows(run(streams.LATEST_STATUS)) == _rows(audit.latest_status(log))
    versions = sorted(name for name in os.listdir(target) if name.startswith("version="))
    buckets = [sum(name.startswith("bucket=") for name in os.listdir(os.path.join(target, v))) for v in versions]
    assert len(versions) == 2 and buckets[0] > 10 and buckets[1] == 1
    assert _rows(run(streams.LATEST_STATUS)) == _rows(audit.latest_status(log))  # nothing new


def test_a_micro_batch_done_again_counts_once(spark, base, scratch_dir):
    log = read_table(spark, base, "migration_log")
    src, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "state")
    log.where("batch_id % 2 = 0").coalesce(1).write.parquet(os.path.join(src, "wave=1"))
    log.where("batch_id % 2 = 1").coalesce(1).write.parquet(os.path.join(src, "wave=2"))
    for attempt in ("a", "b"):  # the second one has lost the first one's checkpoint and does both batches again
        rows = streams.read_stream(spark, src + "/*", "migration_log")
        found = streams.run_upserts(rows, streams.DAILY_COUNTS, target, os.path.join(scratch_dir, attempt))
        assert _rows(found) == _rows(streams.daily_throughput(log))


def _in_one_micro_batch(spark, folder, rows, table, job):
    """The state that ``job`` makes of ``rows``, which arrive in many small files at once."""
    src, target = os.path.join(folder, "src"), os.path.join(folder, "state")
    rows.repartition(6, rows.columns[0], rows.columns[-1]).write.parquet(src)
    assert sum(name.endswith(".parquet") for name in os.listdir(src)) > 1
    found = streams.run_upserts(streams.read_stream(spark, src, table), job, target, os.path.join(folder, "ck"))
    assert [name for name in os.listdir(target) if name.startswith("version=")] == ["version=0"]
    return _rows(found)


def _attempts(spark):
    return log(spark, [{"source_table": f"a.b.t{n % 5}", "batch_id": n, "status": "ERROR" if n % 3 else "SUCCESS",
                        "execution_time": T0 + dt.timedelta(hours=7 * n)} for n in range(12)])


def test_latest_status_takes_small_files_together(spark, scratch_dir):
    rows = _attempts(spark)
    assert _in_one_micro_batch(spark, scratch_dir, rows, "migration_log", streams.LATEST_STATUS) == _rows(audit.latest_status(rows))


def test_batch_status_counts_take_small_files_together(spark, scratch_dir):
    rows = _attempts(spark)
    found = _in_one_micro_batch(spark, scratch_dir, rows, "migration_log", streams.BATCH_STATUS_COUNTS)
    assert found == _rows(streams.batch_status_counts(rows))


def test_latest_sync_reply_takes_small_files_together(spark, scratch_dir):
    rows = replies(spark, [(f"a.b.t{n % 5}", "m.b.t", "SUCCESS", None, T0 + dt.timedelta(hours=n)) for n in range(12)])
    found = _in_one_micro_batch(spark, scratch_dir, rows, "sync_results", streams.LATEST_SYNC_REPLY)
    assert found == _rows(streams.latest_sync_reply(rows))


def test_daily_throughput_takes_small_files_together(spark, scratch_dir):
    rows = _attempts(spark)
    found = _in_one_micro_batch(spark, scratch_dir, rows, "migration_log", streams.DAILY_COUNTS)
    assert found == _rows(streams.daily_throughput(rows))


def test_scan_inventory_goes_on_and_touches_few_buckets(spark, scratch_dir):
    """Lines of one object arrive in two runs, the later ones first, and its error before them."""
    lines = [("id", "int"), ("Table", "a column"), ("# Detailed Table Information", ""), ("Table", "t"), ("Type", "VIEW")]
    whole = describe(spark, "c.d.t", lines)
    for name in ("c.d.a", "c.d.b", "c.d.c"):
        whole = whole.unionAll(describe(spark, name, lines))
    errors = spark.createDataFrame([(1, "c.d.t", "late", T0), (1, "c.d.gone", "no such table", T0)], DESCRIBE_ERRORS)
    src, failed, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("src", "failed", "out", "ck"))
    errors.write.parquet(failed)

    def run():
        return streams.run_scan_inventory(streams.read_stream(spark, src + "/*", "describe_rows"),
                                          streams.read_stream(spark, failed, "describe_errors"), target, checkpoint)

    first = (F.col("full_name") != "c.d.t") | (F.col("pos") > 3)
    whole.where(first).write.parquet(src + "/wave=1")
    assert _rows(run()) == _rows(streams.scan_inventory(whole.where(first), errors))
    whole.where(~first).write.parquet(src + "/wave=2")
    assert _rows(run()) == _rows(streams.scan_inventory(whole, errors))
    state = os.path.join(checkpoint, "objects")
    buckets = [sum(name.startswith("bucket=") for name in os.listdir(os.path.join(state, v)))
               for v in sorted(os.listdir(state)) if v.startswith("version=")]
    assert len(buckets) == 2 and buckets[0] > 1 and buckets[1] == 1
