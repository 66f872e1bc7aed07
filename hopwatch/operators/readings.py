"""Signal messages: validation, typed fields, quarantine and re-publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopwatch.functions import (field, float_text, is_decimal_text, is_integer_text,
                                join_fields, split_keep_empty)
from hopwatch.schemas import READING_COLUMNS, READING_TEXT_COLUMNS

#: Reject reasons, in the order the checks run.
REASONS = ["too_few_fields", "empty_ip", "bad_level", "bad_signal"]

MIN_FIELDS = 11


def reject_reason(value: Column) -> Column:
    """First failing check of a pipe-delimited reading message, else null."""
    parts = split_keep_empty(value)
    n = F.coalesce(F.size(parts), F.lit(0))
    level, strength, noise = field(parts, 8), field(parts, 9), field(parts, 10)
    return (F.when(value.isNull() | (n < MIN_FIELDS), F.lit("too_few_fields"))
            .when(field(parts, 0) == "", F.lit("empty_ip"))
            .when(~is_integer_text(level), F.lit("bad_level"))
            .when(~is_decimal_text(strength) | ~is_decimal_text(noise), F.lit("bad_signal")))


def parse_readings(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Validate every message and split accepted ones into typed fields.

    Keeps every input column and adds the eleven reading fields and ``reason``.
    Rejected rows keep null in every parsed field, so accepted plus rejected
    rows always equal the input.  Text fields are kept exactly as sent;
    signals become the nearest 32-bit floats.  Fields beyond the eleventh are
    ignored.  The whole step is one projection with no shuffle.
    """
    keep = [c for c in messages.columns if c not in READING_COLUMNS and c != "reason"]
    staged = (messages
              .withColumn("_parts", split_keep_empty(F.col(value_col)))
              .withColumn("_reason", reject_reason(F.col(value_col))))
    parts, ok = F.col("_parts"), F.col("_reason").isNull()
    parsed = [F.when(ok, field(parts, i)).alias(c) for i, c in enumerate(READING_TEXT_COLUMNS)] + [
        F.when(ok, field(parts, 8).cast("int")).alias("level"),
        F.when(ok, field(parts, 9).cast("float")).alias("signal_strength"),
        F.when(ok, field(parts, 10).cast("float")).alias("signal_noise"),
        F.col("_reason").alias("reason"),
    ]
    return staged.select(*keep, *parsed)


#: A message with no reject reason: a non-empty address, seven more fields, an
#: integer level and two plain decimal signals, then optional extra fields.
ACCEPTED_MESSAGE = (r"(?s)^[^|]+\|(?:[^|]*\|){7}(-?[0-9]+)\|"
                    r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\|"
                    r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:\|.*)?\z")


def accepted_readings(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the accepted messages, split into typed fields.

    Equivalent to keeping rows of :func:`parse_readings` without a reason,
    but the filter is one anchored pattern plus the level's 32-bit range
    check, and only accepted rows are split; this keeps the work small when
    the filter runs right at the scan.
    """
    value = F.col(value_col)
    level = F.regexp_extract(value, ACCEPTED_MESSAGE, 1)
    ok = value.rlike(ACCEPTED_MESSAGE) & level.try_cast("int").isNotNull()
    keep = [c for c in messages.columns if c not in READING_COLUMNS and c != "reason"]
    staged = messages.filter(ok).withColumn("_parts", split_keep_empty(value))
    parts = F.col("_parts")
    return staged.select(*keep, *[field(parts, i).alias(c) for i, c in enumerate(READING_TEXT_COLUMNS)],
                         field(parts, 8).cast("int").alias("level"),
                         field(parts, 9).cast("float").alias("signal_strength"),
                         field(parts, 10).cast("float").alias("signal_noise"))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted readings of :func:`parse_readings`, without ``reason``."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the raw message and its reject reason."""
    keep = [c for c in parsed.columns if c not in READING_COLUMNS]
    return parsed.filter(F.col("reason").isNotNull()).select(*keep)


def clean_message(readings: DataFrame) -> DataFrame:
    """One clean message per accepted reading, keyed by device.

    The value re-joins the fields with pipes, writing the level as a plain
    integer and each signal as the shortest decimal of its float, so parsing
    the value again gives the same fields.
    """
    value = join_fields([F.col(c) for c in READING_TEXT_COLUMNS]
                        + [F.col("level").cast("string"),
                           float_text("signal_strength"), float_text("signal_noise")])
    return readings.select("seq", F.col("ip").alias("msg_key"), value.alias("value"))
