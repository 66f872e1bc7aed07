"""Remove long strings that occur twice, by sorting suffixes.

Sorting every suffix of a corpus is out of reach, and not needed: of each string
of the given length the places with the smallest hash of a few bytes are taken
as anchors.  They depend on the string alone, so two equal strings hold the same
anchors at the same places.  Only anchors that occur twice are sorted: by the text
after them and by the text before them.  Neighbours in the two orders show how
far an anchor's surroundings are repeated.

The sort is deep-shallow: eight bytes at a time to a shallow depth, and then a
blind trie for each group that is still tied, which compares a string with one
other in full and otherwise looks at branching bytes only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged
from hopwatch.llm.groups import whole_groups

#: Bytes of which an anchor's hash is made.
GRAM = 32
#: Words of eight bytes that are sorted before the blind tries take over.
SHALLOW_WORDS = 8
#: Different surroundings of one anchor that a task sorts; more are compared by hash.
MOST_TOGETHER = 50_000
#: Neighbours that a search looks at before it gives up and leaves the anchor to that comparison.
MOST_STEPS = 2000
#: Surroundings held by a task at a time.
HELD = 20_000


def _sliding(x: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """The extreme of every ``width`` neighbouring values."""
    blocks = np.pad(x, (0, -len(x) % width), mode="edge").reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(x) - width + 1
    return extreme(behind[:last], ahead[width - 1:width - 1 + last])


def anchors(text: bytes, length: int) -> np.ndarray:
    """Places whose hash is the smallest in some string of ``length`` bytes around them."""
    if len(text) < length:
        return np.empty(0, np.int64)
    grams, step = np.frombuffer(text, np.uint8).astype(np.uint32) + np.uint32(1), 1
    while step < GRAM:
        grams = grams[:-step] * np.uint32(0x9E3779B1) + grams[step:]
        grams ^= grams >> np.uint32(15)
        step *= 2
    width = length - GRAM + 1
    least = np.pad(_sliding(grams, width, np.minimum), width - 1)
    return np.flatnonzero(_sliding(least, width, np.maximum) == grams)


def common_prefix(one: bytes, two: bytes) -> int:
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The order of different strings of one length, from a trie of branching bytes."""
    root: list | int = 0
    for new in range(1, len(strings)):
        text, node = strings[new], root
        while isinstance(node, list):
            node = node[1].get(text[node[0]], next(iter(node[1].values())))
        depth = common_prefix(text, strings[node])
        above, node, other = None, root, strings[node]
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][text[depth]] = new
            continue
        branch = [depth, {other[depth]: node, text[depth]: new}]
        if above is None:
            root = branch
        else:
            above[1][text[above[0]]] = branch
    order, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, list):
            open_nodes.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            order.append(node)
    return order


def deep_shallow_order(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sort ``rows`` of bytes within ``groups``; equal rows stay side by side."""
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(">u8")
    order, tied = np.argsort(groups, kind="stable"), np.unique(groups, return_inverse=True)[1]
    for word in range(min(SHALLOW_WORDS, words.shape[1])):
        column = words[:, word].astype(np.uint64)
        order = np.lexsort((column, tied))
        new = (tied[order][1:] != tied[order][:-1]) | (column[order][1:] != column[order][:-1])
        tied[order] = np.r_[0, np.cumsum(new)]
    starts = np.flatnonzero(np.r_[True, np.diff(tied[order]) != 0])
    for start, end in zip(starts, np.r_[starts[1:], len(order)], strict=True):
        if end - start > 1:
            members = order[start:end]
            texts: dict[bytes, list[int]] = {}
            for row in members:
                texts.setdefault(rows[row].tobytes(), []).append(row)
            strings = list(texts)
            order[start:end] = [row for k in blind_trie_order(strings) for row in texts[strings[k]]]
    return order


class _Side:
    """One side of all anchors: its bytes, their order, and the matches of neighbours in it."""

    def __init__(self, texts: list[bytes], width: int, groups: np.ndarray):
        self.rows = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
        self.lengths = np.array([len(t) for t in texts])
        self.order = deep_shallow_order(self.rows, groups)
        one, two = self.order[1:], self.order[:-1]
        self.near = np.where(groups[one] == groups[two], self.matched(one, two), -1)
        self.most = np.zeros(len(texts), np.int64)
        np.maximum.at(self.most, one, self.near)
        np.maximum.at(self.most, two, self.near)

    def matched(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many bytes anchors ``i`` and ``j`` have in common on this side."""
        out = np.empty(len(i), np.int64)
        for at in range(0, len(i), 1 << 14):
            part = slice(at, at + (1 << 14))
            differ = self.rows[i[part]] != self.rows[j[part]]
            out[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), self.rows.shape[1])
        return np.minimum(out, np.minimum(self.lengths[i], self.lengths[j]))

    def neighbours(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of ``wanted`` anchors and others, from near to far, both ways.

        Yields anchors, partners, their match on this side, and a mask to clear
        for anchors that need no more.  What is left after ``MOST_STEPS`` comes
        last, without partners.
        """
        for step in (1, -1):
            lined, near = self.order[::step], self.near[::step]
            place = np.flatnonzero(wanted[lined])
            place = place[place > 0]
            match, distance = near[place - 1], 1
            while len(place) and distance <= MOST_STEPS:
                going = match >= 0
                place, match = place[going], match[going]
                more = np.ones(len(place), bool)
                yield lined[place], lined[place - distance], match, more
                distance += 1
                more &= place >= distance
                place, match = place[more], match[more]
                match = np.minimum(match, near[place - distance])
            if len(place):
                yield lined[place], lined[:0], match, match >= 0


def _reach(side: _Side, other: _Side, length: int) -> np.ndarray:
    """Per anchor the longest match on ``side`` that ``other`` completes to ``length``.

    The neighbours on ``side`` come first: the nearest that completes it is the
    best.  Where many do not, as around a short common passage, those on the other
    side are few.  -1 where neither way ends within ``MOST_STEPS``.
    """
    best = np.zeros(len(side.most), np.int64)
    left_open = np.zeros(len(best), bool)
    for anchor, partner, match, more in side.neighbours(side.most + other.most >= length):
        if not len(partner):
            left_open[anchor[match + other.most[anchor] >= length]] = True
            continue
        more &= (match + other.most[anchor] >= length) & (match > best[anchor])
        at = np.flatnonzero(more)
        full = match[at] + other.matched(anchor[at], partner[at]) >= length
        best[anchor[at[full]]] = match[at[full]]
        more[at[full]] = False
    still_open = np.zeros(len(best), bool)
    for anchor, partner, match, more in other.neighbours(left_open):
        if not len(partner):
            still_open[anchor[(match + side.most[anchor] >= length) & (best[anchor] < side.most[anchor])]] = True
            continue
        more &= (match + side.most[anchor] >= length) & (best[anchor] < side.most[anchor])
        at = np.flatnonzero(more)
        here = side.matched(anchor[at], partner[at])
        full = match[at] + here >= length
        best[anchor[at[full]]] = np.maximum(best[anchor[at[full]]], here[full])
    return np.where(still_open, -1, best)


def repeated_reach(groups: np.ndarray, before: list[bytes], after: list[bytes],
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far back and forth each anchor's surroundings are repeated, 0 if nowhere.

    ``before`` is reversed.  Counts matches with others of the group that are
    ``length`` bytes or longer altogether.
    """
    back, forth = _Side(before, length - GRAM, groups), _Side(after, length, groups)
    return _reach(back, forth, length), _reach(forth, back, length)


def _surroundings(text: bytes, place: int, length: int) -> tuple[bytes, bytes]:
    return text[max(0, place - length + GRAM):place][::-1], text[place:place + length]


def _anchored(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, keys, around, behind, ahead = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                found = anchors(text, length)
                rows += [row] * len(found)
                places.append(found)
                for at in found.tolist():
                    keys.append(xxhash.xxh3_64_intdigest(text[at:at + GRAM]))
                    before = max(0, at - length + GRAM)
                    around.append(xxhash.xxh3_64_intdigest(text[before:at + length], seed=at - before))
                    behind.append(xxhash.xxh32_intdigest(text[max(0, at - length // 2):at]))
                    ahead.append(xxhash.xxh32_intdigest(text[at:at + length // 2]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(np.concatenate(places).astype(np.int32)),
                     *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (keys, around)),
                     *(pa.array(np.array(x, np.uint32).view(np.int32)) for x in (behind, ahead))],
                    ["row", "place", "key", "around", "behind", "ahead"])
    return run


def _fetched(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                text = text.as_py()
                before, after = zip(*(_surroundings(text, w["place"], length) for w in wanted), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([w[name] for w in wanted], pa.int64()) for name in ("key", "around", "n")),
                     pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["key", "around", "n", "before", "after"])
    return run


def _reaches(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key", HELD):
            back, forth = repeated_reach(rows["key"].to_numpy(), rows["before"].to_pylist(),
                                         rows["after"].to_pylist(), length)
            keep = pa.array((back != 0) | (forth != 0))
            yield pa.RecordBatch.from_arrays(
                [rows["key"].combine_chunks(), rows["around"].combine_chunks(), pa.array(back.astype(np.int32)),
                 pa.array(forth.astype(np.int32))], ["key", "around", "back", "forth"]).filter(keep)
    return run


def _windows(length: int):
    """Every string of ``length`` bytes around an anchor, by hash and by its bytes before the anchor."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, around, before, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, at = before[::-1] + after, len(before)
                backs = range(max(0, length - len(after)), len(before) + 1)
                hashes = [xxhash.xxh3_64_intdigest(text[at - b:at - b + length], seed=b) for b in backs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(hashes), pa.int64()), pa.array([around] * len(hashes), pa.int64()),
                     pa.array(backs, pa.int32()), pa.array(np.array(hashes, np.uint64).view(np.int64))],
                    ["key", "around", "back", "window"])
    return run


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of a row joined."""
    for batch in batches:
        out = []
        for spans in batch.column(1).to_pylist():
            runs: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            out.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["row", "removed"])


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """Add to ``docs`` the spans ``removed`` and the bytes ``kept``.

    Texts are taken as UTF-8 bytes, null as empty.  A byte is removed if a string
    of ``length`` bytes that covers it also starts anywhere else, in any row or in
    the same one; all are judged on the texts as given.  ``removed`` has ``start``
    and ``end`` of each run in bytes; ``kept`` is what remains, joined.  Repeated
    rows are copies of each other.  Columns of the added names are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"the length must be {2 * GRAM} bytes or more")
    docs = docs.drop("removed", "kept")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    row = F.xxhash64(F.struct(*docs.columns))
    texts = docs.select(row.alias("row"), text.alias("text")).filter(F.octet_length("text") >= length)
    found = staged(texts.mapInArrow(_anchored(length), "row long, place int, key long, around long, behind int, ahead int"), "anchors")
    seen = found.groupBy("key", "around", "behind", "ahead").agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    # Of a repeat around an anchor, half the length or more lies on one side: others can't have one.
    halves = staged(seen, "surroundings")
    for half in ("behind", "ahead"):
        again = halves.groupBy("key", half).agg(F.count("*").alias(f"n_{half}")).filter(f"n_{half} > 1")
        seen = (halves if half == "behind" else seen).join(again, ["key", half], "left")
    seen = staged(seen.filter("copies > 1 or n_behind > 1 or n_ahead > 1").select("key", "around", "copies", "row"),
                  "likely-surroundings")
    # Equal surroundings are repeated as far as they go. The others are compared once each.
    crowds = staged(seen.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "anchor-groups")
    # Joined before their bytes are fetched, which are many times larger.
    one_each = (found.join(seen.drop("copies").join(crowds, "key"), ["key", "around", "row"])
                .groupBy("row", "key", "around").agg(F.min("place").alias("place"), F.first("n").alias("n"))
                .groupBy("row").agg(F.collect_list(F.struct("key", "around", "place", "n")).alias("wanted")))
    # By sort-merge join at every size, so that what is moved grows evenly with the input.
    around = staged(texts.dropDuplicates(["row"]).join(one_each.hint("merge"), "row").select("text", "wanted")
                    .mapInArrow(_fetched(length), "key long, around long, n long, before binary, after binary"),
                    "surrounding-bytes")
    schema = "key long, around long, back int, forth int"
    sorted_out = staged(around.filter(F.col("n") <= MOST_TOGETHER).select("key", "around", "before", "after")
                        .repartition("key").sortWithinPartitions("key").mapInArrow(_reaches(length), schema), "reaches")
    open_keys = (sorted_out.filter("back < 0 or forth < 0").select("key")
                 .union(crowds.filter(F.col("n") > MOST_TOGETHER).select("key")).distinct())
    windows = (around.join(open_keys, "key", "left_semi").select("key", "around", "before", "after")
               .mapInArrow(_windows(length), "key long, around long, back int, window long"))
    again = windows.groupBy("key", "window").agg(F.count("*").alias("n")).filter("n > 1").select("key", "window")
    compared = (windows.join(again, ["key", "window"]).groupBy("key", "around")
                .agg(F.max("back").alias("back"), (length - F.min("back")).alias("forth")))
    single = sorted_out.join(open_keys, "key", "left_anti").unionByName(compared)
    # Written first, so that Spark can split surroundings that very many places have.
    reach = staged(seen.join(single, ["key", "around"], "left")
                   .filter((F.col("copies") > 1) | F.col("back").isNotNull())
                   .select("key", "around", "back", "forth", (F.col("copies") > 1).alias("whole")), "reaches-by-surroundings")
    whole = F.col("whole")
    spans = (found.join(reach, ["key", "around"])
             .withColumn("start", F.when(whole, F.greatest(F.lit(0), F.col("place") - length + GRAM))
                         .otherwise(F.col("place") - F.col("back")))
             .withColumn("end", F.col("place") + F.when(whole, length).otherwise(F.col("forth")))
             .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    removed = staged(spans.mapInArrow(_merged, "row long, removed array<struct<start:int,end:int>>"), "removed-spans")
    out = (docs.withColumn("_row", row).join(removed.withColumnRenamed("row", "_row").hint("merge"), "_row", "left").drop("_row"))
    size = F.octet_length(text)
    ends = F.transform("removed", lambda s: F.struct(s["start"], F.least(s["end"], size).alias("end")))
    out = out.withColumn("removed", F.coalesce(ends, F.array().cast("array<struct<start:int,end:int>>")))
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), F.col("removed.end")),
                      F.concat(F.col("removed.start"), F.array(size)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    kept = F.aggregate(gaps, F.lit(b""), lambda done, g: F.concat(done, F.substring(text, g["a"] + 1, g["b"] - g["a"])))
    return out.withColumn("kept", F.when(F.size("removed") == 0, text).otherwise(kept))
