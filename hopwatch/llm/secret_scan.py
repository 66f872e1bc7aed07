"""Find secrets in text: known forms, and strings that pass for random.

Known forms are assignments to a password-like name, cloud access keys and long
hexadecimal strings.  Any other run of letters and digits is put through a
battery of randomness tests for its inferred encoding: chi-squared uniformity
over the alphabet, the number of runs above and below its middle, and the
correlation of neighbouring characters.  A string that passes counts as a secret
only if it is much likelier among random strings than in ordinary writing; how much
is set per length class, so that a fixed share of the finds may be false.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopwatch.config import staged
from hopwatch.llm.text import LOWER, UPPER

#: Known forms in order: kind, pattern, group whose length counts, least length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # The least length is part of these patterns: a shorter run holds no longer one.
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: What is tested for randomness: 16 characters or more, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
DIGITS = "0123456789"
#: Encodings from narrow to wide: the first whose characters cover a string is its own.
ENCODINGS = [("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[0-9a-z]+$", DIGITS + LOWER),
             ("^[0-9A-Z]+$", DIGITS + UPPER), ("^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER), ("", DIGITS + UPPER + LOWER + "+/")]
#: Upper 0.1% point of chi-squared with three degrees of freedom, one per test.
BATTERY_LIMIT = 16.27
#: Letters of ordinary writing, each with how many of 1000 letters it is (rare ones raised, as names and codes use them).
LETTER_SHARES = {"a": 80, "b": 15, "c": 30, "d": 42, "e": 125, "f": 22, "g": 20, "h": 58, "i": 70, "j": 4, "k": 8, "l": 40, "m": 25,
                 "n": 67, "o": 75, "p": 20, "q": 3, "r": 60, "s": 63, "t": 90, "u": 28, "v": 10, "w": 22, "x": 4, "y": 16, "z": 3}
#: How often, in percent, one class of characters follows another in ordinary words, names and paths:
#: a for lower case, A for upper case, 0 for digits, + for signs.
FOLLOWS = {"aa": 86, "aA": 3, "a0": 5, "a+": 6, "Aa": 45, "AA": 45, "A0": 5, "A+": 5,
           "0a": 8, "0A": 5, "00": 70, "0+": 17, "+a": 55, "+A": 15, "+0": 28, "++": 2}
#: Steps per unit of -ln p, and the most steps told apart.
STEPS, MOST_STEPS = 4, 800


def _spans(text: Column, pattern: str, group: int = 0) -> Column:
    """``start``, ``end`` and ``value`` (of ``group``) of all matches, counted in characters."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    kind = "struct<at:int,spans:array<struct<start:int,end:int,value:string>>>"

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")).cast(kind)

    matched = F.filter(found, lambda x: x["whole"].isNotNull())
    empty = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)
    spans = F.aggregate(matched, empty, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _known(text: Column, place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the known form at ``place``."""
    long_enough = F.filter(_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    return F.transform(long_enough, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("form"),
                                                       s["end"].alias("end")))


def _log_random(value: Column, alphabet: str) -> Column:
    """ln of the chance of the string among random ones of its length; null if a test fails."""
    size, n = len(alphabet), F.length(value).cast("double")
    letters = F.array(*map(F.lit, alphabet))
    squares = F.aggregate(letters, F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
    uneven = size * squares / n - n
    even_z = (uneven - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    halves = F.translate(value, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
    high = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    mean_runs = 1 + 2 * high * (n - high) / n
    runs_z = F.try_divide(F.regexp_count(halves, F.lit("0+|1+")) - mean_runs,
                          F.sqrt((mean_runs - 1) * (mean_runs - 2) / (n - 1)))

    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
    mean = F.aggregate(places, F.lit(0.0), lambda total, x: total + x) / n
    off = F.transform(places, lambda x: x - mean)
    spread = F.aggregate(off, F.lit(0.0), lambda total, x: total + x * x)
    pairs = F.zip_with(off, F.slice(off, F.lit(2), F.size(off)), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    serial_z = (F.try_divide(F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x), spread) + 1 / n) * F.sqrt(n)

    passed = (F.pow(F.greatest(even_z, F.lit(0.0)), F.lit(2)) + runs_z * runs_z + serial_z * serial_z) <= BATTERY_LIMIT
    return F.when(passed, -n * math.log(size))


def _log_ordinary(value: Column) -> Column:
    """ln of the chance that ordinary writing of this length is this very string."""
    shares = F.array(*(F.struct(F.lit(c).alias("c"), F.lit(math.log(share / 1000)).alias("log")) for c, share in LETTER_SHARES.items()))
    small, n = F.lower(value), F.length(value)
    letters = F.aggregate(shares, F.lit(0.0), lambda total, x: total + x["log"] * (n - F.length(F.replace(small, x["c"], F.lit("")))))
    classes = F.translate(value, LOWER + UPPER + DIGITS + "/", "a" * 26 + "A" * 26 + "0" * 10 + "+")
    digits, signs = (n - F.length(F.replace(classes, F.lit(c), F.lit(""))) for c in "0+")
    pairs = F.array(*(F.struct(F.lit(f"[{pair[0]}](?=[{pair[1]}])").alias("pair"), F.lit(math.log(share / 100)).alias("log"))
                      for pair, share in FOLLOWS.items()))
    order = F.aggregate(pairs, F.lit(-math.log(4)), lambda total, x: total + x["log"] * F.regexp_count(classes, x["pair"]))
    return letters - digits * math.log(10) - signs * math.log(2) + order


def _tested(text: Column) -> Column:
    """Spans of all candidates with their length class and rounded surprise.

    The surprise is -ln of a bound on the chance that ordinary writing is as much
    likelier to be random: a likelihood ratio of r has a chance of at most 1/r
    there.  The encoding is chosen to suit the string, which costs their number.
    """
    def test(span: Column) -> Column:
        value = F.translate(span["value"], "-_", "+/")
        log_random = F.lit(None).cast("double")
        for pattern, alphabet in reversed(ENCODINGS):
            log_random = F.when(value.rlike(pattern), _log_random(value, alphabet)).otherwise(log_random)
        ratio = log_random - math.log(len(ENCODINGS)) - _log_ordinary(value)
        surprise = F.greatest(F.coalesce(ratio, F.lit(0.0)), F.lit(0.0))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.floor(F.log2(F.length(value))).cast("int").alias("length_class"),
                        F.least(F.floor(surprise * STEPS), F.lit(MOST_STEPS)).cast("int").alias("step"))
    return F.transform(_spans(text, CANDIDATE), test)


def _limits(tests: DataFrame, false_share: float) -> dict[int, int]:
    """Per length class the least step that counts, by the Benjamini-Hochberg rule.

    Works on counts by class and step, so the driver gets one row per class.
    """
    above = Window.partitionBy("length_class").orderBy(F.desc("step"))
    counts = (tests.groupBy("length_class", "step").agg(F.count("*").alias("n"))
              .withColumn("as_even", F.sum("n").over(above))
              .withColumn("tests", F.sum("n").over(Window.partitionBy("length_class"))))
    fits = F.exp(-F.col("step") / F.lit(float(STEPS))) <= false_share * F.col("as_even") / F.col("tests")
    return {r["length_class"]: r["least"] for r in
            counts.filter(fits & (F.col("step") > 0)).groupBy("length_class").agg(F.min("step").alias("least")).collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.01, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of ``start``, ``end`` and ``kind``.

    Places count characters from 0, ends excluded.  Kinds are those of ``FORMS``
    and ``random``; spans are ordered by start, then kind in that order.  A
    random string that overlaps a known form is not listed again.
    ``false_share`` bounds the expected share of ordinary strings among the
    random ones.  A null text is empty.  Repeated rows are scanned each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = [_known(text, place, *form) for place, form in enumerate(FORMS)]
    scanned = staged(docs.select(F.col(id_col), F.concat(*known).alias("known"), _tested(text).alias("tested")),
                     "secret-scan")
    limits = _limits(scanned.select(F.explode("tested").alias("t")).select("t.*"), false_share)
    least = F.lit(MOST_STEPS + 1)
    limit_of = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None

    def counts(t: Column) -> Column:
        wanted = least if limit_of is None else F.coalesce(F.try_element_at(limit_of, t["length_class"]), least)
        apart = ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
        return (t["step"] >= wanted) & apart

    random = F.transform(F.filter("tested", counts), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(FORMS)).alias("form"), t["end"].alias("end")))
    kinds = F.array(*(F.lit(kind) for kind, *_ in FORMS), F.lit("random"))
    spans = F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["form"]).alias("kind")))
    return scanned.select(id_col, spans.alias("secrets"))
