"""Data-quality views of the signal stream: re-sent copies and validation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message texts that arrived more than once, across topics.

    One partial aggregate per text; a text sent very often is combined in
    every task before the shuffle.
    """
    return (messages.filter(F.col("value") != "")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"),
                 F.count_distinct("topic").cast("int").alias("topics"))
            .filter(F.col("copies") >= 2))


def quality_report(parsed: DataFrame) -> DataFrame:
    """Messages per topic and outcome, with re-sent copies and distinct devices.

    A message's outcome and device depend only on its text, so all copies of a
    text share them.  Within one topic, every copy but the first of a text is
    re-sent: ``resent = messages - distinct texts``.  Grouping first by text
    keeps the work a two-step partial aggregate, with no join back.
    """
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    per_text = (parsed.withColumn("outcome", outcome)
                .groupBy("topic", "outcome", "value", "ip")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_text.groupBy("topic", "outcome")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("_texts"),
                 F.count_distinct("ip").alias("devices"))
            .select("topic", "outcome", "messages",
                    (F.col("messages") - F.col("_texts")).alias("resent"), "devices"))
