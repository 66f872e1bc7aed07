"""Hand-written cases for the tricky rules, on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopwatch.functions import float_text
from hopwatch.operators import health as H
from hopwatch.operators import merge as M
from hopwatch.operators import readings as R
from hopwatch.operators import topology as TP
from hopwatch.schemas import DEVICE_COLUMNS

HEALTH_CASES = [
    ("first reading counts alone", [(10, 70)], [1]),
    ("strength bound is strict", [(25, 70)], [0]),
    ("noise bound is strict", [(10, 65)], [0]),
    ("degrades then recovers", [(80, 10), (10, 90), (10, 90), (10, 90), (80, 10)], [0, 0, 0, 1, 0]),
    ("repeated value", [(10, 70), (20, 70), (10, 70), (50, 70)], [1, 1, 1, 0]),
    ("float32 boundary", [(24.3, 70), (24.3, 70), (26.4, 70)], [1, 1, 0]),
]


def readings_frame(spark, pairs, ip="192.0.2.9"):
    rows = [(i * 10, ip, float(s), float(n)) for i, (s, n) in enumerate(pairs)]
    return (spark.createDataFrame(rows, "seq long, ip string, signal_strength double, signal_noise double")
            .select("seq", "ip", F.col("signal_strength").cast("float").alias("signal_strength"),
                    F.col("signal_noise").cast("float").alias("signal_noise")))


@pytest.mark.parametrize("case,pairs,flags", HEALTH_CASES, ids=[c[0] for c in HEALTH_CASES])
@pytest.mark.parametrize("buckets", [1, 3])
def test_health_rule(spark, case, pairs, flags, buckets):
    out = H.rolling_signals(readings_frame(spark, pairs), buckets=buckets).orderBy("seq").collect()
    assert [r.health_status for r in out] == flags


def test_float32_boundary_mean_is_exactly_25(spark):
    out = H.rolling_signals(readings_frame(spark, [(24.3, 70), (24.3, 70), (26.4, 70)])).orderBy("seq")
    assert out.collect()[-1].avg_strength == 25.0


def test_last_history_after_repeated_value(spark):
    out = H.rolling_signals(readings_frame(spark, [(10, 70), (20, 70), (10, 70), (50, 70)]))
    assert out.orderBy("seq").collect()[-1].strengths == [20.0, 10.0, 50.0]


def test_seed_fills_a_place(spark):
    seeds = spark.createDataFrame([("192.0.2.9", 10.0, 70.0)], "ip string, signal_strength double, signal_noise double")
    out = H.rolling_signals(readings_frame(spark, [(80, 10), (80, 10), (80, 10)]), seeds=seeds)
    rows = out.orderBy("seq").collect()
    assert rows[0].strengths == [10.0, 80.0] and rows[2].strengths == [80.0, 80.0, 80.0]


def test_idle_gap(spark):
    rows = [(1, "d", 10.0, 70.0, "2026-03-01 00:00:00"), (2, "d", 10.0, 70.0, "2026-03-01 00:01:00"),
            (3, "d", 80.0, 10.0, "2026-03-01 00:02:01"), (4, "d", 80.0, 10.0, "2026-03-01 00:01:30")]
    df = (spark.createDataFrame(rows, "seq long, ip string, signal_strength double, signal_noise double, t string")
          .withColumn("sent_at", F.to_timestamp("t")))
    out = H.rolling_signals(df, idle_gap_seconds=60).orderBy("seq").collect()
    # a gap of exactly 60 s keeps history; 61 s starts fresh; a late reading keeps it
    assert [len(r.strengths) for r in out] == [1, 2, 1, 2]


# Messages made up for the test, one per validation outcome.
MESSAGES = [
    ("192.0.2.1|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4|70.5|12.5", None),
    ("192.0.2.2||||||||2|10|90", None),
    ("192.0.2.3|Utopia|N|O'Dell|10.5|20.5|NetA|OrgA|4|70|12|extra", None),
    ("|70.5|12.5", "too_few_fields"),
    ("|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4|70|12", "empty_ip"),
    ("192.0.2.4|Utopia|N|Alba|10.5|20.5|NetA|OrgA|x|70|12", "bad_level"),
    ("192.0.2.4|Utopia|N|Alba|10.5|20.5|NetA|OrgA| 3|70|12", "bad_level"),
    ("192.0.2.4|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4.0|70|12", "bad_level"),
    ("192.0.2.4|Utopia|N|Alba|10.5|20.5|NetA|OrgA|99999999999|70|12", "bad_level"),
    ("192.0.2.5|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4|NaN|12", "bad_signal"),
    ("192.0.2.5|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4|70|Infinity", "bad_signal"),
    ("192.0.2.5|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4|70|12\n", "bad_signal"),
    ("192.0.2.5|Utopia|N|Alba|10.5|20.5|NetA|OrgA|4|.5|+5.", None),
    ("", "too_few_fields"),
]


def test_message_validation(spark):
    df = spark.createDataFrame([(i, "t", m) for i, (m, _) in enumerate(MESSAGES)],
                               "seq long, topic string, value string")
    parsed = {r.seq: r for r in R.parse_readings(df).collect()}
    for i, (_, reason) in enumerate(MESSAGES):
        assert parsed[i].reason == reason, MESSAGES[i]
    assert parsed[1].country == "" and parsed[1].level == 2
    assert parsed[2].city == "O'Dell" and parsed[2].signal_noise == 12.0
    assert parsed[12].signal_strength == 0.5 and parsed[12].signal_noise == 5.0
    assert parsed[5].ip is None and parsed[5].level is None


def test_clean_message_round_trip(spark):
    df = spark.createDataFrame([(i, "t", m) for i, (m, r) in enumerate(MESSAGES) if r is None],
                               "seq long, topic string, value string")
    good = R.accepted(R.parse_readings(df))
    again = R.accepted(R.parse_readings(R.clean_message(good).select("seq", F.lit("t").alias("topic"), "value")))
    cols = ["seq", *DEVICE_COLUMNS[:-1]]
    assert sorted(map(tuple, good.select(cols).collect())) == sorted(map(tuple, again.select(cols).collect()))


def test_float_text_is_shortest_round_trip(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([
        [round(x, int(k)) for x, k in zip(rng.uniform(-200, 200, 3000), rng.integers(0, 4, 3000))],
        rng.uniform(-1e-3, 1e-3, 300), rng.uniform(1e6, 1e9, 300), [0.0, 74.0, 24.3, 1e-7, 3.0e38]],
    ).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "v float")
    got = [r.t for r in df.select(float_text("v").alias("t")).collect()]
    for v, t in zip(values, got):
        want = np.format_float_positional(v, unique=True, trim="0")
        want = want if "." in want else want + ".0"
        assert t == want, (float(v), t, want)
        assert np.float32(float(t)) == v


# A traceroute printout made up for the test.
TRACE = "\n".join([
    "traceroute to h (10.9.9.9), 64 hops max, 52 byte packets",
    " 1  gw (192.168.0.1)  1.5 ms  1.1 ms",
    " 2  * * *",
    " 3  a (10.0.0.1)  9.25 ms",
    "    b (10.0.0.2)  8.0 ms",
    " 4  * c (10.0.0.3)  7 ms d (10.0.0.4) 6 ms",
    " 5  e (192.168.0.10)  5 ms",
])


def device_rows(spark, rows):
    return spark.createDataFrame(rows, "ip string, country string, region string, city string, longitude string, latitude string, isp string, org string, level int, signal_strength float, signal_noise float, health_status int")


def test_upserts(spark):
    base = device_rows(spark, [("a", "X", None, None, None, None, None, None, 1, 1.0, 2.0, 0)])
    upd = spark.createDataFrame([(2, "a", 1), (1, "a", 0), (5, "new", 1)], "seq long, ip string, health_status int")
    flags = {r.ip: r for r in M.upsert_columns(base, upd, ["health_status"]).collect()}
    assert flags["a"].health_status == 1 and flags["a"].country == "X" and flags["a"].level == 1
    assert flags["new"].health_status == 1 and flags["new"].country is None
    again = M.upsert_columns(M.upsert_columns(base, upd, ["health_status"]), upd, ["health_status"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, flags.values()), key=str)
    rows = device_rows(spark, [("a", "Y", "R", "C", "1", "2", "I", "O", 3, 5.0, 6.0, 0),
                               ("a", "Z", "R", "C", "1", "2", "I", "O", 4, 7.0, 8.0, 0)])
    rows = rows.withColumn("seq", F.when(F.col("country") == "Z", 9).otherwise(3))
    full = {r.ip: r for r in M.upsert_rows(base, rows, cols=DEVICE_COLUMNS).collect()}
    assert full["a"].country == "Z" and full["a"].level == 4


def test_routes_whole_address_match_and_loops(spark):
    lines = spark.createDataFrame([(1, "a|b|c|b|d"), (2, "a|b|c|b|d"), (3, "x|10.0.0.10"), (4, "")],
                                  "line_id long, route string")
    routes = TP.distinct_routes(lines)
    assert routes.count() == 2
    hit = TP.routes_through(routes, spark.createDataFrame([("10.0.0.1",)], "ip string"))
    assert hit.count() == 0
    impact = TP.failure_impact(routes, spark.createDataFrame([("b",)], "ip string")).first()
    assert (impact.routes, impact.downstream_devices) == (1, 2)


def test_long_keys_are_rejected_not_truncated(spark):
    rows = device_rows(spark, [("10.0.0.1", None, None, None, None, None, None, None, 1, 1.0, 1.0, 0),
                               ("2001:db8::1234:5678", None, None, None, None, None, None, None, 1, 1.0, 1.0, 0)])
    ok, bad = M.conform_device_info(rows)
    assert [r.ip for r in ok.collect()] == ["10.0.0.1"]
    assert [r.ip for r in bad.collect()] == ["2001:db8::1234:5678"]
