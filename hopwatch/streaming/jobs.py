"""Structured Streaming jobs: device health, the keyed device table, alerts, windows.

Each job reads a stream of raw signal messages (Kafka in production, or a
folder of Parquet files) and hands every micro-batch to the batch operators.
Outputs are written by batch, so that a repeated batch replaces its own rows and
a restart resumes with every device's history and loses or repeats nothing.

Live runs use a 10-second processing-time trigger; backfills and tests use
``available_now=True``, which processes what is there and stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopwatch.config import materialize, session_settings
from hopwatch.operators import merge as M
from hopwatch.operators import readings as R
from hopwatch.operators import traces as TR
from hopwatch.operators.health import MIN_SEQ, rolling_signals
from hopwatch.schemas import DEVICE_COLUMNS, HEALTH_COLUMNS, MESSAGE_SCHEMA, READING_COLUMNS
from hopwatch.sources.tables import VersionedTable

TOPICS = "signals_edge,signals_core"
ALERT_COLUMNS = ("seq", "ip", "health_status", "previous_status", "sent_at")


# ---------------------------------------------------------------- sources

def file_message_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Signal messages from Parquet files in a folder, with a fixed schema.

    ``pattern`` limits the files taken (a glob on the file name); with
    ``max_files_per_trigger`` a backlog is split over several micro-batches.
    Files are taken in arrival order and each only once.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, brokers: str, topics: str = TOPICS,
                         max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Signal messages from Kafka topics, as one stream.  Needs the Kafka connector package."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return broker_messages(reader.load())


RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def file_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Signal messages from broker records that arrive as Parquet files in ``folder``."""
    return broker_messages(spark.readStream.schema(RECORD_SCHEMA).parquet(folder))


def broker_messages(records: DataFrame) -> DataFrame:
    """Broker records as signal messages.

    Offsets say nothing about the order between partitions, and a device whose
    producer sends no key may use several.  ``seq`` is therefore made of the
    broker's time, to the microsecond if it has them, and, below that, the last
    twelve bits of the offset.
    """
    seq = (F.unix_millis("timestamp") * (1 << 22) + F.pmod(F.unix_micros("timestamp"), F.lit(1000)) * (1 << 12)
           + F.pmod(F.col("offset"), F.lit(1 << 12)))
    return records.select(
        seq.alias("seq"), "topic", F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("sent_at"))


# ---------------------------------------------------------------- runs

@dataclass
class RunOptions:
    """Where a streaming job keeps its checkpoints and outputs, and how it triggers."""
    root: str
    available_now: bool = True
    interval: str = "10 seconds"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


_STATE_STORE = "spark.sql.streaming.stateStore"
#: Windows, joins and ids seen are kept on the executors' disks: a backlog taken at once
#: may have more of them than fit in memory.  Counting them would read each once more.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(rows: DataFrame, writer: DataStreamWriter, opts: RunOptions, name: str) -> StreamingQuery:
    """Start the query that writes ``rows``; one that only takes what is there has ended on return."""
    writer = writer.option("checkpointLocation", opts.checkpoint(name)).queryName(f"{name}-{uuid.uuid4().hex[:8]}")
    trigger = {"availableNow": True} if opts.available_now else {"processingTime": opts.interval}
    with session_settings(rows.sparkSession, STATE_SETTINGS):
        query = writer.trigger(**trigger).start()
    if opts.available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- health

#: Takes the health rows of a micro-batch and its id; repeating a batch must replace its rows.
Sink = Callable[[DataFrame, int], None]

HISTORY_TYPE = "array<struct<seq:bigint,s:float,n:float,ts:timestamp>>"
WINDOW = 3
#: Readings kept per device; a late one is placed among them.
KEPT = 20


def device_state(base: DataFrame, seeded: bool = False) -> DataFrame:
    """The device table with what tracking needs: ``seq`` of the row and ``history``.

    With ``seeded``, a device's stored signals count as one earlier reading.
    """
    first = F.array(F.struct(F.lit(MIN_SEQ).cast("long"), "signal_strength", "signal_noise",
                             F.lit(None).cast("timestamp"))).cast(HISTORY_TYPE)
    known = F.lit(seeded) & F.col("signal_strength").isNotNull() & F.col("signal_noise").isNotNull()
    return base.select(*DEVICE_COLUMNS, F.lit(MIN_SEQ).cast("long").alias("seq"),
                       F.when(known, first).otherwise(F.array().cast(HISTORY_TYPE)).alias("history"))


def _recent(before: DataFrame, readings: DataFrame) -> DataFrame:
    """Each device's last readings, oldest first, after ``readings`` were added to its state."""
    new = readings.select("ip", F.struct("seq", "signal_strength", "signal_noise", "sent_at").alias("e"))
    old = before.select("ip", F.explode("history").alias("e"))
    newest = Window.partitionBy("ip").orderBy(F.desc("e.seq"))
    return (old.union(new).withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= KEPT)
            .groupBy("ip").agg(F.array_sort(F.collect_list("e")).cast(HISTORY_TYPE).alias("history")))


@dataclass
class _Placed:
    """Readings of a micro-batch among those of earlier ones."""
    #: With ``again``, true for earlier readings that follow a late one.
    readings: DataFrame
    #: ``ip`` and ``history``: what comes before the first of them.
    history: DataFrame
    too_late: DataFrame | None = None


def _place(before: DataFrame, readings: DataFrame) -> _Placed:
    """Find the late readings, and the earlier ones that must be judged again because of them.

    A reading is too late if its device has sent so many since that those before it
    are no longer kept.
    """
    known = before.filter(F.size("history") > 0)
    new = readings.withColumn("again", F.lit(False))
    first = readings.groupBy("ip").agg(F.min("seq").alias("first"))
    late = materialize(known.join(first, "ip").filter(F.col("first") < F.col("seq")))
    if late.isEmpty():
        return _Placed(new, known.select("ip", "history"))
    since = F.when(F.size("history") >= KEPT, F.get("history", F.lit(WINDOW - 1))["seq"])
    marked = new.join(late.select("ip", since.alias("_since")), "ip", "left")
    out = F.coalesce(F.col("seq") < F.col("_since"), F.lit(False))
    new = marked.filter(~out).drop("_since")
    # Without those too late, a device's first reading may be another one.
    first = new.groupBy("ip").agg(F.min("seq").alias("first"))
    late = late.drop("first").join(first, "ip")
    again = (late.select(*[c for c in READING_COLUMNS if not c.startswith("signal_")], "first", F.explode("history").alias("e"))
             .filter(F.col("e.seq") > F.col("first"))
             .select("*", F.col("e.seq").alias("seq"), F.col("e.s").alias("signal_strength"),
                     F.col("e.n").alias("signal_noise"), F.col("e.ts").alias("sent_at"), F.lit(True).alias("again"))
             .drop("e", "first"))
    history = (known.join(first, "ip", "left")
               .select("ip", F.filter("history", lambda e: F.col("first").isNull() | (e["seq"] < F.col("first"))).alias("history"))
               .filter(F.size("history") > 0))
    return _Placed(new.unionByName(again, allowMissingColumns=True), history, marked.filter(out).drop("_since", "again"))


def track_health(messages: DataFrame, opts: RunOptions, name: str, base: DataFrame, *sinks: Sink,
                 seeded: bool = False, idle_gap_seconds: float | None = None,
                 preview_rows: int = 0) -> StreamingQuery:
    """Track every device's health and keep the device table, starting from ``base``.

    Each micro-batch is validated, goes through the batch job for rolling
    signals with the last readings of earlier batches before it, and is handed
    to the ``sinks``.  Rejected messages are written to ``quarantine``.  The
    device table, with each device's last readings, is then written as a new
    version to ``name``; a restart goes on from there.

    Readings count in the order of ``seq``.  One that arrives a batch or more late
    is placed among the device's last ``KEPT`` readings, and those after it are
    judged again: the sinks get them with ``again`` set, and the device table keeps
    the newest reading.  One that comes later still is written to ``too_late``.
    """
    table = VersionedTable(messages.sparkSession, opts.output(name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = device_state(base, seeded) if batch_id == 0 else table.read(batch_id - 1)
        parsed = R.parse_readings(batch).persist()
        R.rejected(parsed).write.mode("overwrite").parquet(f"{opts.output('quarantine')}/batch={batch_id}")
        readings = R.accepted(parsed)
        if batch_id == 0:
            placed = _Placed(readings.withColumn("again", F.lit(False)), before.filter(F.size("history") > 0).select("ip", "history"))
        else:
            placed = _place(before, readings)
        if placed.too_late is not None:
            placed.too_late.write.mode("overwrite").parquet(f"{opts.output('too_late')}/batch={batch_id}")
        rows = rolling_signals(placed.readings, WINDOW, history=placed.history, idle_gap_seconds=idle_gap_seconds,
                               previous=True).persist()
        for sink in sinks:
            sink(rows, batch_id)
        if preview_rows:
            rows.select("seq", *DEVICE_COLUMNS).show(preview_rows, truncate=False)
        latest = (M.latest_per_key(rows, "ip", "seq", [*DEVICE_COLUMNS, "seq"])
                  .join(_recent(before, rows.filter("NOT again")), "ip"))
        silent = before.join(latest.select("ip"), "ip", "left_anti")
        table.write(latest.unionByName(silent), batch_id)
        rows.unpersist()
        parsed.unpersist()

    return _start(messages, messages.writeStream.foreachBatch(handle), opts, name)


def read_devices(spark: SparkSession, opts: RunOptions, name: str, base: DataFrame) -> DataFrame:
    """The device table that :func:`track_health` left, with ``seq`` and ``history``."""
    table = VersionedTable(spark, opts.output(name))
    version = table.latest()
    return device_state(base) if version is None else table.read(version)


#: Every column that :func:`appended` may write.
APPENDED_SCHEMA = ("seq bigint, ip string, avg_strength float, strengths array<float>, avg_noise float, noises array<float>, "
                   "health_status int, previous_status int, sent_at timestamp, routes bigint, valid boolean, batch bigint, "
                   "again boolean")


def appended(path: str, *columns: str, keep: Column | None = None,
             enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Sink:
    """A sink that adds the ``columns`` of the rows to ``keep`` to the table at ``path``.

    Rows judged again are added apart from the others; :func:`read_appended` lets
    them take the place of the earlier ones.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        valid = F.lit(True) if keep is None else keep
        kept = enrich(rows.withColumn("valid", valid).filter("again OR valid"))
        kept.select(*columns, "valid", "again").write.partitionBy("again").mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_appended(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The table that :func:`appended` wrote, each row as it was judged last."""
    rows = spark.read.schema(APPENDED_SCHEMA).parquet(path)
    first, again = rows.filter("NOT again"), rows.filter("again")
    if again.isEmpty():
        return first.select(*columns)
    last = again.groupBy("seq").agg(F.max_by(F.struct("valid", *columns), "batch").alias("r"))
    return (first.join(last, "seq", "left_anti").select(*columns)
            .unionByName(last.filter("r.valid").select(*[F.col(f"r.{c}").alias(c) for c in columns])))


def flag_changed() -> Column:
    """A reading whose flag differs from the device's last; a first reading if flagged."""
    return F.coalesce("previous_status", F.lit(0)) != F.col("health_status")


def turned_unhealthy() -> Column:
    """A flagged reading of a device whose last one was not flagged, or that is new."""
    return (F.col("health_status") == 1) & (F.coalesce("previous_status", F.lit(0)) == 0)


def impact_alerts(path: str, routes_per_device: DataFrame) -> Sink:
    """A sink for alerts on devices that turn unhealthy, with the number of routes on them."""
    def with_routes(rows: DataFrame) -> DataFrame:
        return rows.join(routes_per_device, "ip", "left").withColumn("routes", F.coalesce("routes", F.lit(0)))
    return appended(path, "seq", "ip", "routes", keep=turned_unhealthy(), enrich=with_routes)


def live_monitor(messages: DataFrame, opts: RunOptions, base: DataFrame, preview_rows: int = 10) -> StreamingQuery:
    """The whole monitor as one query: device table, health rows, alerts and quarantine.

    With ``available_now=False`` it runs until the returned query is stopped,
    and a later call with the same root goes on where it was.
    """
    return track_health(messages, opts, "devices", base,
                        appended(opts.output("health_events"), *HEALTH_COLUMNS),
                        appended(opts.output("alerts"), *ALERT_COLUMNS, keep=flag_changed()),
                        preview_rows=preview_rows)


def monitor_report(spark: SparkSession, opts: RunOptions, base: DataFrame) -> DataFrame:
    """Per device with readings, what :func:`live_monitor` has written: rows, alerts and current state."""
    health = read_appended(spark, opts.output("health_events"), "ip", "health_status")
    counts = health.groupBy("ip").agg(F.count("*").alias("readings"), F.count_if(F.col("health_status") == 1).alias("flagged"))
    alerts = read_appended(spark, opts.output("alerts"), "ip").groupBy("ip").agg(F.count("*").alias("alerts"))
    devices = read_devices(spark, opts, "devices", base).select("ip", "signal_strength", "signal_noise", "health_status")
    return (counts.join(alerts, "ip", "left").join(devices, "ip")
            .select("ip", "readings", "flagged", F.coalesce("alerts", F.lit(0)).alias("alerts"),
                    "signal_strength", "signal_noise", "health_status"))


# ---------------------------------------------------------------- topology

TRACE_SCHEMA = "trace_id bigint, probe string, target string, started_at timestamp, output string"


def track_links(traces: DataFrame, opts: RunOptions, name: str) -> StreamingQuery:
    """Keep a table of the links that arriving traces cross: ``src, dst, traces, first_seen, last_seen``.

    A re-delivered trace counts once, however much later it comes and also after a
    restart: the ids seen are part of the stream's checkpoint.  After each
    micro-batch the table is written as a new version to ``name``.
    """
    table = VersionedTable(traces.sparkSession, opts.output(name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        links = TR.link_sightings(batch)
        if batch_id > 0:
            links = links.unionByName(table.read(batch_id - 1))
        table.write(links.groupBy("src", "dst").agg(
            F.sum("traces").alias("traces"), F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen")), batch_id)

    once = traces.dropDuplicates(["trace_id"])
    return _start(once, once.writeStream.foreachBatch(handle), opts, name)


def read_links(spark: SparkSession, opts: RunOptions, name: str) -> DataFrame:
    """The table that :func:`track_links` left; empty before its first micro-batch."""
    table = VersionedTable(spark, opts.output(name))
    version = table.latest()
    if version is None:
        return spark.createDataFrame([], "src string, dst string, traces bigint, first_seen timestamp, last_seen timestamp")
    return table.read(version)


# ---------------------------------------------------------------- alerts and traces

#: Parts that the traces are dealt into, so that a device on every trace has no task of its own.
ANSWER_PARTS = 16
ANSWER_SCHEMA = "seq bigint, part int, trace_id bigint, started_at timestamp"


def alert_stream(spark: SparkSession, path: str) -> DataFrame:
    """Alerts on devices that turn unhealthy, from the table at ``path`` that :func:`track_health` is writing.

    Alerts that a late reading brings about later are among them.
    """
    # A repeated batch replaces its files; their rows come again in the new ones.
    alerts = (spark.readStream.schema(APPENDED_SCHEMA).option("ignoreMissingFiles", "true")
              .option("recursiveFileLookup", "true").parquet(path))
    return alerts.filter("valid AND health_status = 1").select("seq", "ip", "sent_at")


def track_answers(alerts: DataFrame, traces: DataFrame, opts: RunOptions, name: str, wait: str = "6 hours",
                  lateness: str = "1 day") -> StreamingQuery:
    """Look for traces on which a device answers after an alert on it.

    ``alerts`` has ``seq``, ``ip`` and ``sent_at``.  A trace counts if it has a hop at
    the address and started at or after the alert, but less than ``wait`` later.
    It is written to ``name`` as soon as both are there.  Where no trace comes, a row
    without one follows when the wait is over.  Either stream may run ahead: Spark
    keeps what the slower one may still need, and forgets it ``lateness`` after.
    """
    parts = F.sequence(F.lit(0), F.lit(ANSWER_PARTS - 1))
    asked = alerts.withWatermark("sent_at", lateness).withColumn("part", F.explode(parts))
    hops = (TR.with_hops(traces.withWatermark("started_at", lateness))
            .select("trace_id", "started_at", F.pmod(F.xxhash64("trace_id"), F.lit(ANSWER_PARTS)).cast("int").alias("hop_part"),
                    F.explode(F.array_distinct(F.transform("hops", lambda h: h["ip"]))).alias("hop_ip")))
    answers = asked.join(hops, (F.col("ip") == F.col("hop_ip")) & (F.col("part") == F.col("hop_part"))
                         & (F.col("started_at") >= F.col("sent_at"))
                         & (F.col("started_at") < F.col("sent_at") + F.expr(f"INTERVAL {wait}")), "left_outer")
    return _start(answers, answers.select("seq", "part", "trace_id", "started_at").writeStream.format("parquet")
                  .outputMode("append").option("path", opts.output(name)), opts, name)


def alert_answers(alerts: DataFrame, answers: DataFrame) -> DataFrame:
    """Every alert with the ``traces`` that answer it, the ``first_answer`` and whether its wait is ``over``.

    ``answers`` is what :func:`track_answers` has written.  A re-delivered trace counts
    once.  An alert with no traces whose wait is over needs a visit to the device.
    """
    found = answers.groupBy("seq").agg(
        F.count_distinct("trace_id").alias("traces"), F.min("started_at").alias("first_answer"),
        (F.count_distinct(F.when(F.col("trace_id").isNull(), F.col("part"))) == ANSWER_PARTS).alias("over"))
    return alerts.join(found, "seq", "left").select(
        "seq", "ip", "sent_at", F.coalesce("traces", F.lit(0)).alias("traces"), "first_answer",
        F.coalesce("over", F.lit(False)).alias("over"))


def windowed_signals(messages: DataFrame, opts: RunOptions, size: str = "10 seconds",
                     slide: str = "2 seconds", lateness: str = "10 minutes") -> str:
    """Per device and sliding window of producer time: count and mean signals.

    A 10-minute event-time watermark drops late readings and closes windows;
    closed windows are appended.  Returns the output folder.
    """
    good = R.accepted(R.parse_readings(messages))
    agg = (good.withWatermark("sent_at", lateness)
           .groupBy(F.window("sent_at", size, slide).alias("w"), "ip")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.avg(F.col("signal_strength").cast("double")).alias("avg_strength"),
                F.avg(F.col("signal_noise").cast("double")).alias("avg_noise"))
           .select("ip", F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "readings", "avg_strength", "avg_noise"))
    _start(agg, agg.writeStream.format("parquet").outputMode("append")
           .option("path", opts.output("windows")), opts, "windows")
    return opts.output("windows")


PAYLOAD_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: By default Spark looks up new files in up to 10,000 tasks and reads 32 small ones in each task.
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
               "spark.sql.files.openCostInBytes": str(64 << 10)}


def landing_payloads(spark: SparkSession, landing: str, opts: RunOptions,
                     max_files_per_trigger: int | None = None) -> str:
    """Ingest whole payload files dropped into a landing folder, each once.

    The file source records every file it has taken in its checkpoint, so a
    restart ingests only new files.  Returns the output folder.
    """
    # The source keeps to the settings of its session, which other jobs don't share.
    session = spark.newSession()
    for key, value in SMALL_FILES.items():
        session.conf.set(key, value)
    reader = session.readStream.format("binaryFile").schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing)
    text = F.decode("content", "UTF-8")
    rows = files.select(
        F.regexp_extract("path", r"([0-9]+)\.txt$", 1).cast("long").alias("trace_id"),
        F.col("length").alias("bytes"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("int").alias(
            "lines"),
        text.alias("content"))
    _start(rows, rows.writeStream.format("parquet").outputMode("append")
           .option("path", opts.output("payloads")), opts, "payloads")
    return opts.output("payloads")

