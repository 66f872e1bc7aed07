"""Faults in a cable plant, found from the modems at the ends of its branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import materialize


def _totals_below(devices: DataFrame) -> DataFrame:
    """Add up what hangs below each device, itself included.

    ``devices`` has ``device``, ``parent``, and its own ``modems``, ``failing`` and
    ``first`` (the device if it is a modem).  Round k adds what lies 2^(k-1) to
    2^k - 1 links below a device, so a plant of depth 1000 takes ten rounds.
    ``depth`` counts the devices above.
    """
    known = materialize(devices.withColumn("up", F.col("parent")).withColumn("depth", F.when(F.col("parent").isNull(), 0).otherwise(1)))
    open_before = None
    while True:
        still_open = known.filter("up IS NOT NULL").count()
        if not still_open:
            return known.drop("up")
        if still_open == open_before:
            raise ValueError("the links of the plant run in a circle")
        open_before = still_open
        below = (known.filter("up IS NOT NULL AND modems > 0").groupBy(F.col("up").alias("device"))
                 .agg(F.sum("modems").alias("more"), F.sum("failing").alias("more_failing"), F.min("first").alias("other")))
        above = known.select(F.col("device").alias("up"), F.col("up").alias("next"), F.col("depth").alias("higher"))
        known = materialize(known.join(below, "device", "left").join(above, "up", "left").select(
            "device", "parent", F.col("next").alias("up"),
            (F.col("modems") + F.coalesce("more", F.lit(0))).alias("modems"),
            (F.col("failing") + F.coalesce("more_failing", F.lit(0))).alias("failing"),
            F.least("first", "other").alias("first"),
            (F.col("depth") + F.coalesce("higher", F.lit(0))).alias("depth")))


def fault_locations(links: DataFrame, modems: DataFrame, snr_below: float = 25.0) -> DataFrame:
    """The devices that explain failing modems: ``device`` and the ``modems`` below it.

    ``links`` has ``device`` and ``parent`` (null at the top) and forms trees of any
    depth; ``modems`` has ``device`` and ``snr``.  A device's id may be of any type
    that can be ordered.  A modem fails if its ``snr`` is less than ``snr_below``;
    modems without one are left out.

    A device is faulty if all modems below it fail, and it stands for the faulty
    devices below it.  Where only one branch of it has modems, the fault may as well
    lie further down, and the lowest device above the same modems is named: a modem
    that fails alone is its own fault.  Repeated rows count once.
    """
    own = (modems.filter("snr IS NOT NULL").groupBy("device")
           .agg(F.max((F.col("snr") < snr_below).cast("long")).alias("failing")))
    ends = own.select("device", F.lit(None).alias("parent"))
    tops = links.select(F.col("parent").alias("device"), F.lit(None).alias("parent")).filter("device IS NOT NULL")
    parents = links.select("device", "parent").unionByName(tops).unionByName(ends).groupBy("device").agg(F.max("parent").alias("parent"))
    devices = parents.join(own.withColumn("_modem", F.lit(True)), "device", "left").select(
        "device", "parent", F.when(F.col("_modem"), 1).otherwise(0).cast("long").alias("modems"),
        F.coalesce("failing", F.lit(0)).alias("failing"), F.when(F.col("_modem"), F.col("device")).alias("first"))
    faulty = materialize(_totals_below(devices).filter("modems > 0 AND modems = failing"))
    above = faulty.select(F.col("device").alias("parent"), F.lit(True).alias("explained"))
    # Devices above the same modems agree in their first modem and in the number of modems.
    return (faulty.join(above, "parent", "left").groupBy("first", "modems")
            .agg(F.max_by("device", "depth").alias("device"), F.count_if(F.col("explained").isNull()).alias("topmost"))
            .filter("topmost > 0").select("device", "modems"))
