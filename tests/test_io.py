"""Readers and writers: exact round trips through files and an embedded SQL store."""

import os
import tempfile

from pyspark.sql import functions as F
from hopwatch.plans import signals as S
from hopwatch.schemas import HOP_LOG_HEADER, MODEM_COLUMNS
from hopwatch.sinks.files import read_lines, write_lines
from hopwatch.sinks.topics import publish
from hopwatch.sources import read_table
from hopwatch.sources.files import read_modem_csv, union_feeds
from tests.oracle import rows_of


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_modem_csv_round_trip(spark, odd_dir):
    table = read_table(spark, odd_dir, "modem_stats")
    path = os.path.join(fresh("modem-csv-"), "out")
    (table.filter(F.col("equip_addr") != "EQUIP_ADDR").write.option("header", True)
     .option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    got = read_modem_csv(spark, path)
    assert got.columns == [n for n, _ in MODEM_COLUMNS]
    want = table.filter(F.col("equip_addr") != "EQUIP_ADDR")
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_header_written_once_on_append(spark):
    path = os.path.join(fresh("hoplog-"), "log")
    rows = spark.createDataFrame([("1|1|a|1 ms|||||||",), ("1|2|b|2 ms|||||||",)], "value string")
    write_lines(rows, path, HOP_LOG_HEADER, mode="append")
    write_lines(rows, path, HOP_LOG_HEADER, mode="append")
    text = spark.read.text(path).collect()
    assert sum(r.value == HOP_LOG_HEADER for r in text) == 1
    assert read_lines(spark, path, HOP_LOG_HEADER).count() == 4


def test_union_feeds(spark):
    a = spark.createDataFrame([(1, "x")], "seq long, value string")
    b = spark.createDataFrame([("y", 2)], "value string, seq long")
    assert sorted(r.seq for r in union_feeds(a, b).collect()) == [1, 2]


def test_hop_log_file_round_trip(spark, odd_dir):
    from hopwatch.functions import field, split_keep_empty
    from hopwatch.plans import traces as TRP
    path = os.path.join(fresh("hop-log-"), "log")
    hops = TRP.trace_to_hop_log(spark, odd_dir, path)
    TRP.trace_to_hop_log(spark, odd_dir, path)
    text = spark.read.text(path)
    assert text.filter(F.col("value") == HOP_LOG_HEADER).count() == 1
    parts = split_keep_empty("value")
    back = read_lines(spark, path, HOP_LOG_HEADER).select(
        field(parts, 0).cast("long").alias("trace_id"), field(parts, 1).cast("int").alias("level"),
        *[field(parts, i).alias(c) for i, c in enumerate(
            ["ip", "response_time", "country", "region", "city", "longitude", "latitude", "isp", "org"], 2)])
    want = sorted(rows_of(hops))
    got = sorted(rows_of(back))
    assert got == sorted(want + want)


def test_route_file_holds_the_routes(spark, odd_dir):
    from hopwatch.plans import traces as TRP
    folder = os.path.join(fresh("route-file-"), "out")
    routes = TRP.hop_log_to_routes(spark, odd_dir, folder)
    lines = [r.value for r in spark.read.text(f"{folder}/text").collect()]
    assert sorted(lines) == sorted(r.route for r in routes.collect())
    assert spark.read.parquet(f"{folder}/malformed_lines").count() >= 0


def test_upsert_script_replayed_in_any_order(spark):
    import random
    import re

    from hopwatch.schemas import DEVICE_SCHEMA
    from hopwatch.sinks.script import upsert_statements, write_script

    # Made-up devices; texts hold quotes, backslashes, commas and line breaks.
    def device(ip, org, level=3, strength=1.5):
        return (ip, "Ç", "O'Dell", "a\\b", "1", "2", "I, 'J'", org, level, strength, 0.5, 1)
    present = [device("10.0.0.1", "same"), device("10.0.0.2", "old"), device("10.0.0.3", None), device("10.0.0.9", "stays")]
    wanted = [device("10.0.0.1", "same"), device("10.0.0.2", "new"), device("10.0.0.3", ""), device("10.0.0.4", "one\ntwo"),
              device("1234567890123456", "long key")]
    old, new = (spark.createDataFrame(rows, DEVICE_SCHEMA) for rows in (present, wanted))
    statements, rejected = upsert_statements(old, new)
    assert [r.ip for r in rejected.collect()] == ["1234567890123456"]
    rows = statements.collect()
    assert {(r.ip, r.action) for r in rows} == {("10.0.0.2", "update"), ("10.0.0.3", "update"), ("10.0.0.4", "insert")}
    table = {r.ip: tuple(r) for r in old.collect()}
    for r in random.Random(1).choices(rows, k=40):
        inside = re.fullmatch(r"upsert into DEVICE_INFO values \((.*)\)", r.statement, re.S).group(1)
        texts = [t.replace("''", "'").replace("\\\\", "\\") for t in re.findall(r"'((?:[^'\\]|''|\\\\)*)'(?:, |$)", inside)]
        level, strength, noise, health = inside.rsplit(", ", 4)[1:]
        table[texts[0]] = (*texts, int(level), float(strength), float(noise), int(health))
    want = {r.ip: tuple(r) for r in old.collect()} | {r.ip: tuple(r) for r in new.collect() if len(r.ip) < 16}
    assert {k: [str(x)[:9] for x in v] for k, v in table.items()} == {k: [str(x)[:9] for x in v] for k, v in want.items()}
    folder = os.path.join(fresh("script-"), "out")
    write_script(statements, folder)
    assert sum(r.value.endswith(");") for r in spark.read.text(folder).collect()) == 3


def test_a_busy_device_is_published_by_many_tasks(spark):
    rows = [(seq, "busy" if seq % 10 else f"device {seq % 7}", f"value {seq}") for seq in range(2000)]
    folder = fresh("topics-")
    # So few rows would otherwise end up in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish(spark.createDataFrame(rows, "seq long, msg_key string, value string"), "out", folder=folder, order="seq")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {}
    for r in spark.read.parquet(f"{folder}/out").select("*", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append((r.msg_key, r.seq, r.value))
    assert sorted((seq, key, value) for part in files.values() for key, seq, value in part) == rows
    assert all(part == sorted(part) for part in files.values())
    assert max(sum(key == "busy" for key, *_ in part) for part in files.values()) < 900
