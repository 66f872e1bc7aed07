"""Streaming jobs must give the batch answers however the input is cut."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hopwatch.operators import health as H
from hopwatch.operators import merge as M
from hopwatch.operators import readings as R
from hopwatch.operators import topology as TP
from hopwatch.plans import signals as S
from hopwatch.schemas import DEVICE_COLUMNS, DEVICE_SCHEMA, HEALTH_COLUMNS, MESSAGE_SCHEMA
from hopwatch.sources import read_table
from hopwatch.streaming import jobs as J
from tests.oracle import rows_of


def same_rows(a, b):
    ra, rb = sorted(rows_of(a), key=str), sorted(rows_of(b), key=str)
    assert len(ra) == len(rb)
    assert ra == rb


def split_messages(spark, data_dir, parts):
    """Write the message table as ``parts`` files in seq order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="messages-", dir="/tmp")
    msgs = read_table(spark, data_dir, "reading_messages")
    bounds = msgs.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        msgs.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def batch_files(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def _stream_in_parts(spark, data_dir, restart_after, **kwargs):
    """Feed the messages as several files, one per micro-batch, stopping once midway."""
    folder = split_messages(spark, data_dir, 4)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    none = spark.createDataFrame([], DEVICE_SCHEMA)
    files = batch_files(folder)
    for i, src in enumerate(files):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{i:03d}-{f}"))
        if i == restart_after or i == len(files) - 1:
            stream = J.file_message_stream(spark, landing, max_files_per_trigger=1)
            J.track_health(stream, opts, "devices", none, J.appended(opts.output("health_events"), *HEALTH_COLUMNS),
                           J.appended(opts.output("alerts"), *J.ALERT_COLUMNS, keep=J.flag_changed()), **kwargs)
    return opts


def _events(spark, opts):
    return J.read_appended(spark, opts.output("health_events"), *HEALTH_COLUMNS)


def test_stream_survives_restart_and_batching(spark, small_dir):
    opts = _stream_in_parts(spark, small_dir, restart_after=1)
    same_rows(_events(spark, opts), S.rolling_signals(spark, small_dir))
    changes = H.health_changes(S.rolling_health(spark, small_dir)).select(*J.ALERT_COLUMNS)
    same_rows(J.read_appended(spark, opts.output("alerts"), *J.ALERT_COLUMNS), changes)
    # The first run ended with versions 0 and 1; the second wrote 2 and 3.
    assert sorted(os.listdir(opts.output("devices"))) == [f"version={k}" for k in range(4)]


def test_no_python_in_the_tracking_plan(spark, small_dir):
    rows = H.rolling_signals(S.accepted_readings(spark, small_dir), previous=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def part_files(spark, data_dir):
    """The tables of ``data_dir`` with the messages as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in os.listdir(data_dir):
        if name != "reading_messages.parquet":
            os.symlink(os.path.join(data_dir, name), os.path.join(folder, name))
    read_table(spark, data_dir, "reading_messages").repartition(3).write.parquet(
        os.path.join(folder, "reading_messages.parquet"))
    return folder


def test_very_late_readings_count(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    start = datetime(2026, 3, 3)
    for seq, hours in enumerate([0, 1, -30, 2]):
        row = (seq, "signals_edge", None, "10.0.0.1|a|b|c|1|2|d|e|3|20|70", start + timedelta(hours=hours))
        (spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing))
        J.track_health(J.file_message_stream(spark, landing), opts, "devices", spark.createDataFrame([], DEVICE_SCHEMA),
                       J.appended(opts.output("health_events"), *HEALTH_COLUMNS), idle_gap_seconds=60)
    rows = _events(spark, opts).orderBy("seq").collect()
    assert [(r["seq"], len(r["strengths"])) for r in rows] == [(0, 1), (1, 1), (2, 2), (3, 1)]


def test_a_live_run_goes_on_until_stopped(spark, small_dir):
    opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"), available_now=False, interval="1 second")
    base = M.device_base(read_table(spark, small_dir, "device_status"))
    query = J.live_monitor(J.file_message_stream(spark, split_messages(spark, small_dir, 2) + "/*"), opts, base, 0)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    same_rows(J.read_devices(spark, opts, "devices", base).select(*DEVICE_COLUMNS),
              S.device_table_after_readings(spark, small_dir).select(*DEVICE_COLUMNS))


def test_broker_time_orders_records(spark):
    at = datetime(2026, 3, 3)
    records = [("t", 0, 900, at, "first"), ("t", 1, 5, at + timedelta(milliseconds=1), "second"),
               ("t", 1, 6, at + timedelta(milliseconds=1), "third"), ("u", 0, 1, at + timedelta(seconds=9), "fourth")]
    df = spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp, value string")
    out = J.broker_messages(df.withColumn("key", F.lit(None).cast("binary")).withColumn("value", F.encode("value", "utf-8")))
    assert [r["value"] for r in out.orderBy("seq").collect()] == ["first", "second", "third", "fourth"]


def test_idle_reset_stream_equals_batch(spark, small_dir):
    want = H.rolling_signals(S.accepted_readings(spark, small_dir), idle_gap_seconds=60)
    opts = _stream_in_parts(spark, small_dir, restart_after=2, idle_gap_seconds=60)
    same_rows(_events(spark, opts), want.select(*HEALTH_COLUMNS))


def _state_files(opts, name):
    """Kinds of files in which a query's checkpoint keeps its state."""
    return {os.path.splitext(f)[1] for _, _, files in os.walk(os.path.join(opts.checkpoint(name), "state"))
            for f in files if not f.startswith((".", "_"))}


def test_open_windows_are_kept_on_disk(spark, small_dir):
    opts = J.RunOptions(tempfile.mkdtemp(prefix="windows-", dir="/tmp"))
    before = {key: spark.conf.get(key, None) for key in J.STATE_SETTINGS}
    J.windowed_signals(J.file_message_stream(spark, os.path.join(small_dir, "{reading_messages}.parquet")), opts)
    # State that is held in memory is logged as .delta files.
    kinds = _state_files(opts, "windows")
    assert ".zip" in kinds and ".delta" not in kinds
    assert {key: spark.conf.get(key, None) for key in J.STATE_SETTINGS} == before


def _arrive(spark, seqs, opts, base, *sinks, **kwargs):
    """Readings of one device with the given places in the log, as one micro-batch of a restarted run."""
    start = datetime(2026, 3, 3)
    rows = [(seq, "signals_edge", None, f"10.0.0.1|a|b|c|1|2|d|e|{seq}|{20 + seq * 7 % 11}|{60 + seq * 5 % 13}",
             start + timedelta(minutes=seq)) for seq in seqs]
    landing = opts.output("landing")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    J.track_health(J.file_message_stream(spark, landing), opts, "devices", base,
                   J.appended(opts.output("health_events"), *HEALTH_COLUMNS),
                   J.appended(opts.output("alerts"), *J.ALERT_COLUMNS, keep=J.flag_changed()), *sinks, **kwargs)
    return spark.read.parquet(landing)


@pytest.mark.parametrize("batches", [[[1, 2, 4], [3]], [[5, 9], [1, 7], [8, 3, 12], [2], [4, 6, 10, 11]]])
@pytest.mark.parametrize("idle", [None, 90])
def test_late_readings_take_their_place(spark, batches, idle):
    opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    none = spark.createDataFrame([], DEVICE_SCHEMA)
    for seqs in batches:
        messages = _arrive(spark, seqs, opts, none, idle_gap_seconds=idle)
    want = H.rolling_signals(R.accepted_readings(messages), idle_gap_seconds=idle)
    same_rows(_events(spark, opts), want.select(*HEALTH_COLUMNS))
    same_rows(J.read_appended(spark, opts.output("alerts"), *J.ALERT_COLUMNS), H.health_changes(want).select(*J.ALERT_COLUMNS))
    same_rows(J.read_devices(spark, opts, "devices", none).select(*DEVICE_COLUMNS),
              M.apply_readings(none, want).select(*DEVICE_COLUMNS))


def test_readings_that_come_too_late_are_reported(spark):
    opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    none = spark.createDataFrame([], DEVICE_SCHEMA)
    _arrive(spark, range(10, 50), opts, none)
    _arrive(spark, [3, 33, 50], opts, none)
    assert [r.seq for r in spark.read.parquet(opts.output("too_late")).collect()] == [3]
    assert _events(spark, opts).count() == 42
    assert J.read_devices(spark, opts, "devices", none).first().level == 50


def test_links_of_traces_in_any_order_and_after_a_restart(spark):
    def trace(k, *ips):
        hops = "\n".join(f" {n} host ({ip})  1.0 ms" for n, ip in enumerate(ips, 1))
        return k, "p", "t", datetime(2026, 3, k), f"traceroute to t (9.9.9.9)\n{hops}"
    traces = [trace(1, "192.168.0.1", "a", "b"), trace(2, "192.168.0.1", "a", "c", "c", "a", "c"), trace(3, "x")]
    stored = spark.createDataFrame([("localhost", "a"), ("a", "z")], "src string, dst string")
    want = {("localhost", "a", "confirmed", 2, 1, 2), ("a", "b", "new", 1, 1, 1), ("a", "c", "new", 1, 2, 2),
            ("c", "c", "new", 1, 2, 2), ("c", "a", "new", 1, 2, 2), ("a", "z", "unseen", 0, None, None)}
    for order in ([[0], [1, 0, 2], [1]], [[1, 2], [0, 0]]):
        opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        assert J.read_links(spark, opts, "links").count() == 0
        for batch in order:
            rows = [traces[k] for k in batch]
            spark.createDataFrame(rows, J.TRACE_SCHEMA).coalesce(1).write.mode("append").parquet(opts.output("landing"))
            J.track_links(spark.readStream.schema(J.TRACE_SCHEMA).parquet(opts.output("landing")), opts, "links")
        got = TP.link_changes(stored, J.read_links(spark, opts, "links")).collect()
        assert {(*r[:4], *[t and t.day for t in r[4:]]) for r in got} == want


def test_traces_answer_alerts_whichever_comes_first(spark):
    start = datetime(2026, 3, 1)
    # Hours after the start; the device "b" answers no trace in time.
    alerts = [(1, "a", 0), (2, "b", 1), (3, "a", 5), (4, "a", 100), (5, "quiet", 200), (6, "b", 300), (7, "b", 301)]
    traces = [(10, 0, "a"), (11, 5, "a"), (12, 6, "a"), (13, 7, "b"), (14, 99, "a"), (15, 103, "a"), (16, 200, "c"),
              (17, 300, "c"), (18, 301, "c")]
    want = {1: (2, 0), 2: (0, None), 3: (2, 5), 4: (1, 103), 5: (0, None), 6: (0, None), 7: (0, None)}

    def arrive(opts, kind, keys):
        if kind == "alerts":
            rows = [(seq, ip, start + timedelta(hours=h)) for seq, ip, h in alerts if seq in keys]
            frame = spark.createDataFrame(rows, "seq long, ip string, sent_at timestamp")
        else:
            rows = [(k, "p", "t", start + timedelta(hours=h), f"to t\n 1 x ({ip})  1.0 ms\n 2 x ({ip})  2.0 ms")
                    for k, h, ip in traces if k in keys]
            frame = spark.createDataFrame(rows, J.TRACE_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(opts.output(kind))

    all_alerts, all_traces = range(1, 6), range(10, 17)
    for steps in ([(all_alerts, [10]), ([], all_traces)], [([1], all_traces), ([2, 3], [11]), ([4, 5], [])]):
        # At last both go on, so that the waits before are over.
        steps = [*steps, ([6], [17]), ([7], [18])]
        opts = J.RunOptions(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        for some_alerts, some_traces in steps:
            arrive(opts, "alerts", some_alerts)
            arrive(opts, "traces", some_traces)
            J.track_answers(spark.readStream.schema("seq long, ip string, sent_at timestamp").parquet(opts.output("alerts")),
                            spark.readStream.schema(J.TRACE_SCHEMA).parquet(opts.output("traces")), opts, "answers")
        # Alerts and traces that wait for each other are kept on disk; .delta files would log state held in memory.
        assert ".delta" not in _state_files(opts, "answers")
        got = J.alert_answers(spark.read.parquet(opts.output("alerts")),
                              spark.read.schema(J.ANSWER_SCHEMA).parquet(opts.output("answers"))).collect()
        assert {r.seq: (r.traces, r.first_answer and (r.first_answer - start) // timedelta(hours=1)) for r in got} == want
        assert {r.seq: r.over for r in got if not r.traces} == {2: True, 5: True, 6: False, 7: False}


def test_small_payload_files_share_tasks(spark, tmp_path):
    landing, cores = tmp_path / "landing", spark.sparkContext.defaultParallelism
    landing.mkdir()
    count = 80 * cores
    for k in range(count):
        (landing / f"{k}.txt").write_text(f"to {k}\n")
    out = J.landing_payloads(spark, str(landing), J.RunOptions(str(tmp_path / "run")))
    got = spark.read.parquet(out)
    assert {(r.trace_id, r.content) for r in got.collect()} == {(k, f"to {k}\n") for k in range(count)}
    # Every task writes one file.
    assert len(got.inputFiles()) <= cores + 1
