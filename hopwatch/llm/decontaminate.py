"""Find documents that contain benchmark items, also with other numbers or names.

Text becomes a template: numbers, units after numbers, and names turn into
typed placeholders.  Windows of template words are joined by hash between the
documents and the items.  Where windows match, the values behind the
placeholders must map consistently from item to document, so that a question
asked again with new values is found and a chance likeness is not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopwatch.config import materialize, staged

WINDOW = 5
#: A window counts only with this many words that are no placeholders.
LEAST_PLAIN = 3
#: Characters from the private use area mark names and units; numbers need no mark.
NAME, UNIT = "\ue002", "\ue003"
#: Marks a capitalised word at the start of a sentence until it is clear whether it is a name.
FIRST = "\ue004"
#: Units of measurement that may follow a number.
UNITS = ("km", "cm", "mm", "m", "kg", "mg", "g", "lb", "lbs", "oz", "ft", "in", "mi", "mph", "l", "ml",
         "s", "ms", "min", "h", "hours", "minutes", "seconds", "days", "weeks", "months", "years",
         "miles", "feet", "inches", "pounds", "meters", "metres", "dollars", "cents", "euros", "percent")


def marked_words(text: Column) -> Column:
    """The words of ``text`` in lower case, names and units with their mark.

    A name is a capitalised word after a lower-case word or a comma, and the same
    word at the start of a sentence.  Words in capitals are ordinary ones.
    Separators within numbers go.
    """
    out = F.regexp_replace(F.coalesce(text, F.lit("")), r"[.,](?=[0-9])(?<=[0-9].)", "")
    out = F.regexp_replace(out, rf"(?<=[0-9])\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f" {UNIT}$1")
    out = F.regexp_replace(out, r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll},]\s)", NAME)
    out = F.regexp_replace(out, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])", FIRST)
    words = F.filter(F.split(F.lower(out), rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{UNIT}{FIRST}]+"), lambda w: w != "")

    def settled(found: Column, names: Column) -> Column:
        def one(w: Column) -> Column:
            word = F.substring(w, 2, 1 << 20)
            return F.when(~w.startswith(FIRST), w).when(F.array_contains(names, word), F.concat(F.lit(NAME), word)).otherwise(word)
        return F.transform(found, one)

    def names(found: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(found, lambda w: w.startswith(NAME)), lambda w: F.substring(w, 2, 1 << 20)))
    return _once(words, lambda found: _once(names(found), lambda known: settled(found, known)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out only once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _bare(word: Column) -> Column:
    """A word without its mark."""
    return F.translate(word, NAME + UNIT, "")


def template(words: Column) -> Column:
    """A number for each word: negative and the same for all placeholders of a type."""
    def code(word: Column) -> Column:
        first = F.ascii(word)
        return (F.when(first <= ord("9"), F.lit(-1).cast("long"))
                .when(first.between(ord(NAME), ord(UNIT)), -first.cast("long"))
                .otherwise(F.xxhash64(word).bitwiseAND(F.lit((1 << 63) - 1))))
    return F.transform(words, code)


def _windows(rows: DataFrame) -> DataFrame:
    """``id``, place ``pos`` and ``hash`` of each window of ``codes``."""
    at = F.when(F.size("codes") >= WINDOW, F.sequence(F.lit(0), F.size("codes") - WINDOW))
    hashes = F.transform(at, lambda i: F.xxhash64(*(F.get(F.col("codes"), i + k) for k in range(WINDOW))))
    return rows.select("id", F.posexplode(hashes).alias("pos", "hash"))


def find_leaks(docs: DataFrame, items: DataFrame, least_share: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    One row per pair with ``share`` (of the item's template windows found,
    ``least_share`` or more) and ``verbatim`` (false when values differ).  Null
    texts contain nothing.  Items without a window that has ``LEAST_PLAIN``
    plain words, such as those of under five words, are never found.  Rows that
    share an id count as one document or item.
    """
    items = staged(items.select(F.col(item_col).alias("id"), marked_words(F.col(item_text_col)).alias("words"))
                   .withColumn("codes", template(F.col("words"))), "benchmark-words")
    plain = F.size(F.filter(F.slice("codes", F.col("pos") + 1, WINDOW), lambda c: c >= 0))
    # A written table has a known size: Spark sends a small one to all tasks and moves no windows.
    wanted = (_windows(items).join(items.drop("words"), "id").filter(plain >= LEAST_PLAIN)
              .select(F.col("id").alias("item"), F.col("pos").alias("item_pos"), "hash"))
    # In a copy without capitals, or all in capitals, names are ordinary words.
    named = F.transform("words", lambda w: F.when(w.startswith(NAME), _bare(w)).otherwise(w))
    as_written = (_windows(items.select("id", template(named).alias("codes")))
                  .select(F.col("id").alias("item"), F.col("pos").alias("item_pos"), "hash"))
    places = wanted.select("item", "item_pos")
    kept = as_written.join(places.toDF("_item", "_pos"), F.col("item").eqNullSafe(F.col("_item"))
                           & (F.col("item_pos") == F.col("_pos")), "left_semi")
    wanted = staged(wanted.union(kept).distinct(), "benchmark-windows")
    totals = wanted.groupBy("item").agg(F.countDistinct("item_pos").alias("windows"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (_windows(texts.select("id", template(marked_words(F.col("text"))).alias("codes")))
             .join(wanted, "hash"))
    # Windows of one copy of an item lie at one distance between the two places.
    copies = materialize(found.groupBy("id", "item", (F.col("pos") - F.col("item_pos")).alias("shift"))
                         .agg(F.collect_set("item_pos").alias("places"), F.min("item_pos").alias("first"),
                              F.max("item_pos").alias("last")))
    pairs = _share(copies, totals, least_share).select("id", "item")
    likely = materialize(copies.join(pairs.withColumnRenamed("id", "pair_id").withColumnRenamed("item", "pair_item"),
                                     F.col("id").eqNullSafe(F.col("pair_id"))
                                     & F.col("item").eqNullSafe(F.col("pair_item"))).drop("pair_id", "pair_item"))
    ids = likely.select(F.col("id").alias("likely_id")).distinct()
    doc_words = (texts.join(ids, F.col("id").eqNullSafe(F.col("likely_id")), "left_semi")
                 .select(F.col("id").alias("text_id"), marked_words(F.col("text")).alias("doc_words")))
    item_words = items.select(F.col("id").alias("words_id"), F.col("words").alias("item_words"))
    length = F.col("last") - F.col("first") + WINDOW
    values = F.filter(F.arrays_zip(F.slice("item_words", F.col("first") + 1, length).alias("asked"),
                                   F.slice("doc_words", F.col("first") + F.col("shift") + 1, length).alias("given")),
                      lambda v: (F.ascii(v["asked"]) <= ord("9"))
                      | F.ascii(v["asked"]).between(ord(NAME), ord(UNIT)))
    checked = (likely.join(doc_words, F.col("id").eqNullSafe(F.col("text_id")))
               .join(item_words, F.col("item").eqNullSafe(F.col("words_id")))
               .withColumn("values", F.array_distinct(values))
               .withColumn("consistent", F.size("values") == F.size(F.array_distinct(
                   F.transform("values", lambda v: v["asked"]))))
               .withColumn("verbatim", F.forall("values", lambda v: _bare(v["asked"]).eqNullSafe(_bare(v["given"]))))
               .filter("consistent"))
    return _share(checked, totals, least_share).withColumnsRenamed({"id": id_col, "item": item_col})


def _share(copies: DataFrame, totals: DataFrame, least: float) -> DataFrame:
    verbatim = F.max("verbatim") if "verbatim" in copies.columns else F.lit(None)
    return (copies.groupBy("id", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"),
                 verbatim.alias("verbatim"))
            .join(totals.withColumnRenamed("item", "total_item"), F.col("item").eqNullSafe(F.col("total_item")))
            .withColumn("share", F.col("found") / F.col("windows"))
            .filter(F.col("share") >= least)
            .select("id", "item", "share", "verbatim"))
