"""Delete blocks of lines that a document shares with an earlier one.

Documents meet through the passages they share: lines, or neighbouring short lines
that together have enough words to count.  Each meets the first document that has
the passage, so the number of pairs follows the number of lines, however many
documents share one.  Each pair is aligned by patience diff, again and again until
no shared passage is left, and the blocks that align are deleted from the later one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged
from hopwatch.llm.text import word_count

#: ASCII white space, which does not count at the ends of a line.
WHITE = " \t\n\v\f\r"
ODD = 0x9E3779B97F4A7C15


def patience_matches(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in an alignment of the two, in order.

    Equal lines at both ends are matched, then the longest increasing run of
    lines that occur once in each part; the parts in between follow suit.
    """
    matches, parts = [], [(0, len(later), 0, len(earlier))]
    while parts:
        a, a_end, b, b_end = parts.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts_a, counts_b = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        where = {earlier[j]: j for j in range(b, b_end) if counts_b[earlier[j]] == 1}
        unique = [(i, where[later[i]]) for i in range(a, a_end) if counts_a[later[i]] == 1 and later[i] in where]
        anchors = _longest_increasing(unique)
        for (i, j), (next_i, next_j) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            if anchors and next_i > i + 1 and next_j > j + 1:
                parts.append((i + 1, next_i, j + 1, next_j))
        matches += anchors
    return sorted(matches)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs`` whose second values increase."""
    tops, piles, before = [], [], {}
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before[k] = piles[pile - 1] if pile else None
        tops[pile:pile + 1], piles[pile:pile + 1] = [j], [k]
    run, k = [], piles[-1] if piles else None
    while k is not None:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def _aligned_blocks(later: list, earlier: list[int], sizes: list[int], least_words: int) -> list[int]:
    """Places in ``later`` of aligned blocks that hold ``least_words`` words or more."""
    out, block, last = [], [], None
    for i, j in [*patience_matches(later, earlier), (-1, -1)]:
        if last != (i - 1, j - 1):
            if sum(sizes[k] for k in block) >= least_words:
                out += block
            block = []
        block.append(i)
        last = (i, j)
    return out


def passages(sizes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest passages with enough words from, and up to, each line.

    Every line of a longer passage lies in one of them.
    """
    words = np.r_[0, np.cumsum(sizes)]
    at = np.flatnonzero(sizes)
    ends = np.searchsorted(words, words[at] + least_words)
    starts = np.searchsorted(words, words[at + 1] - least_words, side="right") - 1
    spans = np.concatenate([np.c_[at, ends], np.c_[starts, at + 1]])
    spans = np.unique(spans[(spans[:, 0] >= 0) & (spans[:, 1] <= len(sizes))], axis=0)
    return spans[:, 0], spans[:, 1]


def shared_blocks(later: list[int], earlier: list[int], sizes: list[int], least_words: int) -> list[int]:
    """Places in ``later`` of all blocks of ``least_words`` words or more that ``earlier`` has too."""
    rest, out = list(later), []
    while found := _aligned_blocks(rest, earlier, sizes, least_words):
        out += found
        for k in found:
            rest[k] = None
    known = set(earlier)
    if any(size and line in known for line, size in zip(rest, sizes, strict=True)):
        # Patience diff has no anchor in lines that one of the two repeats.
        words = dict(zip(later, sizes, strict=True))
        known = {tuple(earlier[a:b]) for a, b in zip(*passages(np.array([words.get(x, least_words) for x in earlier]), least_words),
                                                     strict=True)}
        out += {k for a, b in zip(*passages(np.array(sizes), least_words), strict=True)
                if tuple(rest[a:b]) in known for k in range(a, b)}
    return out


def _passage_keys(least_words: int):
    """Hashes of each document's passages."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for k, (lines, sizes) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                hashes = lines.values.to_numpy().view(np.uint64)
                # Sums of hashes times powers of an odd number tell the hash of any run of lines.
                power = np.cumprod(np.full(len(hashes), ODD, np.uint64))
                back = np.cumprod(np.full(len(hashes), pow(ODD, -1, 1 << 64), np.uint64))
                sums = np.r_[np.uint64(0), np.cumsum(hashes * power)]
                start, end = passages(sizes.values.to_numpy(), least_words)
                found = np.unique((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))
                ids.append(np.full(len(found), k))
                keys.append(found.view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(ids))),
                                                  pa.array(np.concatenate(keys))], ["id", "passage"])
    return run


def remove_shared_lines(docs: DataFrame, least_words: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with shared blocks deleted from ``text_col``; adds ``n_lines`` and ``n_removed``.

    Lines are equal if they are so without the white space around them.  Of the
    documents that share a line, the one with the smallest id keeps it.  Blocks
    of fewer than ``least_words`` words stay; all others go, in whatever order.  A text that loses all its lines is
    empty.  Null texts, rows without id, and lines repeated within a document or
    between rows of one id stay as they are.
    """
    docs = docs.drop("n_lines", "n_removed")
    raw = F.split(F.col(text_col), "\n")
    lines = staged(docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
                   .select(F.col(id_col).alias("id"),
                           F.transform(raw, lambda x: F.xxhash64(F.btrim(x, F.lit(WHITE)))).alias("lines"),
                           F.transform(raw, lambda x: word_count(x).cast("int")).alias("sizes")), "lines")
    id_type = lines.schema["id"].dataType.simpleString()
    held = staged(lines.mapInArrow(_passage_keys(least_words), f"id {id_type}, passage long"), "passages")
    # Written first, so that Spark can split a passage that very many documents have.
    first = staged(held.groupBy("passage").agg(F.min("id").alias("earlier"), F.max("id").alias("last"))
                   .filter("last > earlier"), "first-holders")
    pairs = held.join(first, "passage").filter("id > earlier").select("id", "earlier").distinct()

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared_blocks(*row, least_words) for row in
                     zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             ["id", "places"])

    places = (pairs.join(lines, "id")
              .join(lines.select(F.col("id").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
              .select("id", "lines", "earlier_lines", "sizes")
              .mapInArrow(aligned, f"id {id_type}, places array<int>")
              .select("id", F.explode("places").alias("place")))
    removed = staged(places.groupBy("id").agg(F.collect_set("place").alias("places")), "removed-lines")
    raw = F.split("text", "\n")
    kept = F.array_join(F.filter(raw, lambda x, i: ~F.array_contains("places", i)), "\n")
    # By sort-merge join at every size, so that what is moved grows evenly with the input.
    # The columns of docs travel as one, so that none can clash with a helper.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(kept)
    return (rows.join(removed.hint("merge"), "id", "left")
            .select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns],
                    F.coalesce(F.size(raw), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).alias("n_removed")))
