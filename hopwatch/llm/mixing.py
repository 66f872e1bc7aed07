"""Mix sources to target weights by entropy balancing.

A mix is a rate for every document: how often it is taken on average.  Among
all rates that give each source its target number of words, entropy balancing
picks those closest to "every document once" in relative entropy.  They have
the form ``min(max_rate, exp(dual * size / mean size))`` with one dual per
source, which is the root of an increasing function, found by Newton steps.
The steps run over counts of documents by source and size, so their cost
follows the number of different sizes and not the number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopwatch.config import materialize, staged

TOLERANCE = 1e-6
MAX_STEPS = 200


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_rate: float) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code point order, null last, take the ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``max_rate`` times its
    source's size; what is above goes to the others by weight.  The final
    level per unit of weight is found from running sums over the sources in
    the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    filling = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    most = max_rate * F.col("source_size")
    levels = (weighted
              .withColumn("full_at", most / F.col("weight"))
              .withColumn("budget", share * F.sum("source_size").over(every))
              .withColumn("full_words", F.coalesce(F.sum(most).over(before), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(every)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.col("budget") - F.col("full_words")) / F.col("open_weight"))
              # The first source that its level does not fill has the highest such level, which holds for all after it.
              .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)))
    target = F.when(F.col("level").isNull(), most).otherwise(F.least(most, F.col("level") * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def _exact_sum(x: Column) -> Column:
    """A sum that doesn't depend on the order of the rows, so that reruns agree."""
    return F.sum(x.cast("decimal(34,6)")).cast("double")


#: Steps in which documents of a source get one more copy.
TURNS = 4096


def _duals(cells: DataFrame, max_rate: float) -> DataFrame:
    """The dual of each source: Newton steps, kept inside a shrinking bracket."""
    log_cap = math.log(max_rate)
    state = (cells.groupBy("key", "source_size", "target", "mean_size")
             .agg((F.min("size") / F.first("mean_size")).alias("least"))
             .withColumn("low", F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / F.col("least")))
             .withColumn("high", log_cap / F.col("least"))
             .withColumn("dual", F.when(F.col("target") >= max_rate * F.col("source_size"), F.col("high"))
                         .otherwise(0.0))
             .select("key", "low", "high", "dual", F.lit(False).alias("done")))
    x = F.col("size") / F.col("mean_size")
    rate = F.exp(F.col("dual") * x)
    words = F.col("size") * F.col("docs")
    for _ in range(MAX_STEPS):
        state = materialize(state)
        if state.filter(~F.col("done")).isEmpty():
            return state.select("key", "dual")
        sums = (cells.join(state, "key")
                .groupBy("key", "low", "high", "dual", "target")
                .agg(_exact_sum(words * F.least(F.lit(max_rate), rate)).alias("taken"),
                     _exact_sum(F.when(rate < max_rate, words * x * rate).otherwise(0.0)).alias("slope")))
        newton = F.when(F.col("slope") > 0,
                        -F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope"))
        reach = 2 * F.greatest(F.abs("dual"), F.lit(0.5))
        stepped = F.col("dual") + F.greatest(-reach, F.least(reach, newton))
        done = F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target")
        state = (sums
                 .withColumn("done", done)
                 .withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("dual")).otherwise(F.col("low")))
                 .withColumn("high", F.when(F.col("taken") >= F.col("target"), F.col("dual")).otherwise(F.col("high")))
                 .withColumn("next", F.when((stepped > F.col("low")) & (stepped < F.col("high")), stepped)
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .select("key", "low", "high",
                         F.when(F.col("done"), F.col("dual")).otherwise(F.col("next")).alias("dual"), "done"))
    raise RuntimeError(f"the mix did not settle in {MAX_STEPS} steps")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_rate: float = 2.0, id_col: str = "doc_id") -> DataFrame:
    """Decide how many copies of each document a mix takes.

    ``docs`` has an id, ``source`` and ``size`` (words, not null) and any other
    columns, which stay.  Adds ``source_size``, ``target`` (words for the
    source), ``rate``, ``copies`` and ``taken`` (words taken, copies counted).

    Rates become copies within each source from small to large sizes: whole
    parts are taken outright, and the remaining fractions of a size are summed
    up and passed on, so that the words taken stay near the target.  Documents
    of one source and size are told apart by a hash of their id; a rerun picks
    the same ones.  Repeated rows get the same copies.  Documents without
    words are taken once and add nothing.  An empty table gives an empty mix.
    ``docs`` is read three times.
    """
    added = ("source_size", "target", "rate", "copies", "taken")
    docs = docs.drop(*added)
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    counts = materialize(docs.groupBy("source", "size").agg(F.count("*").alias("docs")))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"),
                                         F.sum("docs").alias("source_docs"))
    targets = materialize(source_targets(sizes.drop("source_docs"), weights, share, max_rate)
                          .withColumn("key", key).drop("source")
                          .join(sizes.select(key.alias("key"), "source_docs"), "key"))
    cells = materialize(counts.filter("size > 0").select(key.alias("key"), "size", "docs")
                        .join(targets, "key")
                        .withColumn("mean_size", F.col("source_size") / F.col("source_docs")))
    up_to = Window.partitionBy("key").orderBy("size")
    rate = F.least(F.lit(max_rate), F.exp(F.col("dual") * F.col("size") / F.col("mean_size")))
    passed = F.floor(F.round(F.sum(F.col("part") * F.col("docs")).over(up_to), 6) + 0.5)
    rated = (cells.join(_duals(cells, max_rate), "key")
             .withColumn("rate", rate)
             .withColumn("whole", F.floor("rate"))
             .withColumn("part", F.col("rate") - F.col("whole"))
             .withColumn("passed", passed)
             .withColumn("extra", (F.col("passed") - F.coalesce(F.lag("passed").over(up_to), F.lit(0)))
                         / F.col("docs"))
             .select(F.col("key").alias("_cell_key"), F.col("size").alias("_cell_size"), "rate", F.col("whole").alias("_whole"),
                     F.col("extra").alias("_extra")))
    joined = (docs.withColumn("_key", key)
              .join(rated, (F.col("_key") == F.col("_cell_key")) & (F.col("size") == F.col("_cell_size")), "left")
              .drop("_cell_key", "_cell_size")
              .join(targets.select(F.col("key").alias("_key"), "source_size", "target"), "_key")
              .drop("_key"))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    # How soon a document gets one more copy: at 0 on average, never beyond the greatest rate.
    turn = F.when((F.col("size") > 0) & (F.col("_whole") < max_rate), F.floor((draw - F.col("_extra")) * TURNS)).cast("int")
    joined = joined.withColumn("_turn", turn)
    # A written table has a known size: Spark sends a small one to all tasks.
    last = staged(_last_turns(joined.select(key.alias("key"), "size", F.col("_whole").alias("whole"), "target", "_turn")), "last-turns")
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.col("_whole") + F.when(F.col("_turn") <= F.col("_last"), 1).otherwise(0)).cast("long")
    return (joined.withColumn("_key", key).join(last.select(F.col("key").alias("_key"), F.col("last").alias("_last")), "_key", "left")
            .withColumn("rate", F.coalesce("rate", F.lit(1.0)))
            .withColumn("copies", copies)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_whole", "_extra", "_turn", "_last", "_key"))


def _last_turns(docs: DataFrame) -> DataFrame:
    """``key`` and ``last``: the turn up to which the source's words come nearest to its target.

    Draws even out over many documents; in a source of few they may not.  The work
    is on one row per source and turn.
    """
    sums = materialize(docs.filter("size > 0").groupBy("key", "target", F.coalesce("_turn", F.lit(TURNS + 1)).alias("turn"))
                       .agg(F.sum(F.col("size") * F.col("whole")).alias("sure"), F.sum("size").alias("words")))
    source = Window.partitionBy("key")
    up_to = source.orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = sums.groupBy("key").agg(F.first("target").alias("target"), F.sum("sure").alias("taken")).withColumn("turn", F.lit(-TURNS - 1))
    some = (sums.withColumn("taken", F.sum("sure").over(source) + F.sum("words").over(up_to)).filter(F.col("turn") <= TURNS)
            .select("key", "target", "taken", "turn"))
    return (none.unionByName(some).groupBy("key")
            .agg(F.min_by("turn", F.struct(F.abs(F.col("taken") - F.col("target")), F.abs("turn"))).alias("last")))
