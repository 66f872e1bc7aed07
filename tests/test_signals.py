import pytest

from hopwatch.operators import readings as R
from hopwatch.plans import signals as S
from hopwatch.plans.sql import reference_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_current_health_matches_reference(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(S.current_device_health(spark, d), reference_sql("current_device_health"), d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_accepted_path_equals_parser(spark, request, which):
    d = request.getfixturevalue(which)
    msgs = S.read_table(spark, d, "reading_messages")
    want = R.accepted(R.parse_readings(msgs)).drop("msg_key", "value")
    got = R.accepted_readings(msgs).drop("msg_key", "value")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_accepted_path_on_odd_messages(spark):
    from tests.test_cases import MESSAGES
    df = spark.createDataFrame([(i, "t", m) for i, (m, _) in enumerate(MESSAGES)],
                               "seq long, topic string, value string")
    assert sorted(r.seq for r in R.accepted_readings(df).collect()) == [
        i for i, (_, reason) in enumerate(MESSAGES) if reason is None]


def test_readings_are_shuffled_once_for_the_rolling_scan(spark, tmp_path):
    values = [(k, "t", f"10.0.0.{k % 9}|a|b|c|1.0|2.0|i|o|3|20.5|70.5") for k in range(90)]
    messages = spark.createDataFrame(values, "seq long, topic string, value string")
    messages.selectExpr("*", "CAST(NULL AS STRING) AS msg_key", "timestamp_seconds(seq) AS sent_at").write.parquet(
        f"{tmp_path}/reading_messages.parquet")
    found = S.rolling_health(spark, str(tmp_path)).select("ip", "seq", "health_status")
    assert found.count() == 90 and len(found.collect()) == 90
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
