"""Rows that are valid but unusual."""

from pyspark.sql import functions as F
from hopwatch.operators import topology as TP
from hopwatch.operators.skew import spread_join
from hopwatch.plans import traces as T
from hopwatch.sources.files import read_node_file
from tests.oracle import rows_of


def test_a_route_of_one_address(spark):
    lines = spark.createDataFrame([(1, "localhost"), (2, "localhost|10.0.0.1"), (3, "")], "line_id long, route string")
    assert [(r.src, r.dst, r.lines) for r in TP.edges(lines).collect()] == [("localhost", "10.0.0.1", 1)]
    degrees = {r.ip: r.routes for r in TP.degrees(TP.distinct_routes(lines), TP.edges(lines)).collect()}
    assert degrees == {"localhost": 2, "10.0.0.1": 1}


def test_node_details_write_the_node_file(spark, small_dir, tmp_path):
    path = str(tmp_path / "nodes")
    nodes = T.hop_log_to_node_details(spark, small_dir, path)
    back = read_node_file(spark, path)
    assert back.count() == nodes.count() > 0
    same = nodes.select(*back.columns).na.fill("")
    assert sorted(rows_of(back.na.fill("")), key=str) == sorted(rows_of(same), key=str)


def test_spread_join_equals_a_join(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("ip"))
    names = rows.select("ip").distinct().filter("ip <> '950'").withColumn("name", F.upper("ip"))
    got = spread_join(rows, names, "ip", F.col("id")).select("id", "name")
    assert sorted(got.collect()) == sorted(rows.join(names, "ip").select("id", "name").collect())
