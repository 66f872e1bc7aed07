"""Publishing keyed messages to a topic.

Messages are ``(msg_key, value)`` rows.  With broker addresses they go to
Kafka (the key becomes the message key, so one device's messages land on one
topic partition and keep their order).  Without brokers, a Parquet folder per
topic stands in.  There, messages with an order are dealt out by key and by
ranges of that order, and lie in order within each file: a device that sends a
large share of all messages is written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.operators.ordered import BUCKET, with_order_buckets


def publish(messages: DataFrame, topic: str, *, brokers: str | None = None,
            folder: str | None = None, order: str | None = None,
            bounds: tuple[int, int] | None = None) -> None:
    """Write keyed messages to ``topic``, on Kafka or into ``folder/topic``.

    ``order`` names a column of whole numbers; its lowest and highest value as
    ``bounds`` save a pass over the messages.
    """
    if brokers:
        (messages.select(F.col("msg_key").alias("key"), F.col("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", brokers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give brokers or a folder")
    if order:
        messages = (with_order_buckets(messages, F.col(order), bounds=bounds).repartition("msg_key", BUCKET)
                    .sortWithinPartitions("msg_key", order).drop(BUCKET))
    messages.write.mode("append").parquet(f"{folder}/{topic}")
