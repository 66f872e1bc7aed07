"""Packing documents into training sequences with as little padding as possible.

Texts become token ids, long ones are cut into pieces of one sequence each, and
the pieces are packed by minimum bin slack: for the longest piece that is left,
a subset-sum over all lengths still available finds the combination that fills a
sequence best, and that combination is taken as often as the supply allows.  The
search works on the number of pieces of each length, of which there are never more
than a sequence has places, so it takes the same time for any number of documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopwatch.config import staged

#: Words whose ids a worker remembers.
WORDS_KEPT = 1_000_000
#: Words tokenized at a time.
NEW_WORDS = 8192
#: Bytes of text that a worker turns into ids at a time.
TEXT_BYTES = 4_000_000


class WordIds:
    """Token ids by word, for tokenizers that never join characters across a space.

    Most words of a text have occurred before, and looking their ids up is much
    faster than tokenizing them again.  New words go through the tokenizer's steps
    one by one: many are brought into normal form at once, and those that are then
    the same, such as a word in capitals, go through the others only once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: What the steps on their own would not treat as the whole tokenizer does.
        self._special = re.compile("|".join([r"\s", *added]), re.IGNORECASE)
        self._clear()

    def _clear(self) -> None:
        self._places: dict[str, int] = {}
        self._ids, self._ends = np.empty(1 << 16, np.uint32), array("q", [0])

    def _keep(self, words: list[str], found: list[list[int]]) -> None:
        first, sizes = self._ends[-1], np.fromiter(map(len, found), np.int64, len(found))
        ends = first + np.cumsum(sizes)
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(max(ends[-1], len(self._ids)), np.uint32)])
        self._ids[first:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] - first)
        self._places.update(zip(words, range(len(self._ends) - 1, len(self._ends) - 1 + len(words)), strict=True))
        self._ends.frombytes(ends.tobytes())

    def _learn(self, words: list[str]) -> None:
        steps, places = self._tokenizer, self._places
        plain = [] if steps.normalizer is None or steps.pre_tokenizer is None else [
            w for w in words if w and not self._special.search(w)]
        normal = steps.normalizer.normalize_str(" ".join(plain)).split(" ") if plain else []
        if len(normal) != len(plain):
            plain = normal = []
        new = [w for w in dict.fromkeys(normal) if w not in places]
        if new:
            ends = list(accumulate(len(w) + 1 for w in new))
            tokenize, at, found = steps.model.tokenize, 0, [[] for _ in new]
            for part, (start, _) in steps.pre_tokenizer.pre_tokenize_str(" ".join(new)):
                while start >= ends[at]:
                    at += 1
                found[at] += [t.id for t in tokenize(part)]
            self._keep(new, found)
        places.update(zip(plain, map(places.__getitem__, normal), strict=True))
        rest = [w for w in words if w not in places]
        if rest:
            self._keep(rest, [f.ids for f in steps.encode_batch_fast(rest, add_special_tokens=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        # Signs after a letter are a token of their own, so they may stand apart.
        apart = pc.replace_substring_regex(texts, pattern=r"(\pL)([.,;:!?#$%&*])", replacement=r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._places) > WORDS_KEPT:
            self._clear()
        new = [w for w in known if w not in self._places]
        for at in range(0, len(new), NEW_WORDS):
            self._learn(new[at:at + NEW_WORDS])
        ends = np.frombuffer(self._ends, np.int64)
        place = np.fromiter(map(self._places.__getitem__, known), np.int64, len(known))
        starts, sizes = ends[place], ends[place + 1] - ends[place]
        del ends
        starts, sizes = starts[words.indices], sizes[words.indices]
        before = np.r_[0, np.cumsum(sizes)]
        ids = self._ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.diff(before[bounds])


#: The tokenizer last used by this worker, with the words it knows.
_KNOWN: dict[str, WordIds] = {}


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with a bounded amount of text."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + TEXT_BYTES)))
        yield batch.slice(at, to - at)
        at = to


def _cut(definition: str, capacity: int, end_id: int, id_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _KNOWN:
            _KNOWN.clear()
            _KNOWN[definition] = WordIds(definition)
        for batch in batches:
            for part in _slices(batch):
                ids, sizes = _KNOWN[definition].encode(part.column(1))
                full = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                bounds = np.r_[0, np.cumsum(length)] * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(full)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)).cast(id_type), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), data.cast(pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as token ids, followed by ``end_id``, in pieces of at most ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (unsigned 32-bit, little-endian).
    All pieces but a document's last are full.  An empty or null text gives one
    piece with ``end_id`` alone; repeated rows and ids each give their own pieces.
    ``tokenizer_file`` is a file of the ``tokenizers`` library whose tokens never
    span a space; it is read here, so workers need not have it.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.mapInArrow(_cut(definition, capacity, end_id, to_arrow_type(kind)), schema)
            .withColumnRenamed("id", id_col))


def fill_bins(counts: Sequence[int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts[length]`` pieces of each length up to ``capacity``.

    Returns combinations as ``(times, [(length, pieces), ...])``.  Each holds the
    longest piece that is left and the others that leave the least slack with it.
    """
    left = dict(sorted(((size, n) for size, n in enumerate(counts) if n), reverse=True))
    out = []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        left[longest] -= 1
        # Bit s is set if some of the pieces seen so far add up to s.
        sums, steps, mask = 1, [], (1 << room + 1) - 1
        for size, n in left.items():
            n = min(n, room // size)
            take = 1
            while n and not sums >> room & 1:
                take = min(take, n)
                steps.append((size, take, sums))
                sums |= sums << take * size & mask
                n -= take
                take *= 2
            if sums >> room & 1:
                break
        left[longest] += 1
        filled, used = sums.bit_length() - 1, {longest: 1}
        for size, take, before in reversed(steps):
            if not before >> filled & 1:
                used[size] = used.get(size, 0) + take
                filled -= take * size
        times = min(left[size] // n for size, n in used.items())
        for size, n in used.items():
            left[size] -= times * n
            if not left[size]:
                del left[size]
        out.append((times, list(used.items())))
    return out


def _numbered(capacity: int):
    """Number the pieces of each length within a task, in the order they come."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(1).to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            first = np.searchsorted(ranked, ranked)
            rank = np.empty(len(batch), np.int64)
            rank[order] = np.arange(len(batch)) - first + seen[ranked]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(rank)],
                ["row", "size", "part", "rank"])
    return run


def _placed(runs: np.ndarray):
    """Give each piece its place; ``runs`` has one row per combination and length."""
    keys = runs["size"] << 44 | runs["rank"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy() for k in (1, 2))
            at = runs[np.searchsorted(keys, size << 44 | rank, side="right") - 1]
            turn, within = np.divmod(rank - at["rank"], at["pieces"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(at["sequence"] + turn),
                                              pa.array(at["offset"] + within * size)], ["row", "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Pack pieces of given lengths into as few sequences of ``capacity`` as possible.

    Adds ``sequence_id`` (from 0) and ``offset``, the place in the sequence; the
    pieces of a sequence follow each other without gaps.  Columns of these names
    that ``pieces`` already has are replaced, all others are kept.  Repeated rows
    are packed each.  A length that is null, under 1 or over ``capacity`` fits
    nowhere: its row stays, with both columns null.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.col(length_col).cast("long")
    rows = pieces.select(F.struct(*columns).alias("row"),
                         F.when(size.between(1, capacity), size).otherwise(0).alias("size"))
    fields = rows.schema.fields
    listed = staged(rows.mapInArrow(_numbered(capacity), T.StructType(
        [*fields, T.StructField("part", T.IntegerType()), T.StructField("rank", T.LongType())])), "pieces")
    by_part = listed.groupBy("size", "part").agg(F.count("*").alias("n"))
    counts = [0] * (capacity + 1)
    for size_, n in by_part.filter("size > 0").groupBy("size").agg(F.sum("n")).collect():
        counts[size_] = n
    found, taken, sequence = [(0, 0, 1, -1, -1)], [0] * (capacity + 1), 0
    for times, used in fill_bins(counts, capacity):
        offset = 0
        for length, n in used:
            found.append((length, taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += length * n
        sequence += times
    kind = np.dtype([(name, np.int64) for name in ("size", "rank", "pieces", "sequence", "offset")])
    runs = np.sort(np.array(found, kind), order=["size", "rank"])
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (listed.join(offsets, ["size", "part"])
              .select("row", "size", (F.col("rank") + F.col("before")).alias("rank"))
              .mapInArrow(_placed(runs), T.StructType([fields[0], T.StructField("sequence_id", T.LongType()),
                                                       T.StructField("offset", T.LongType())])))
    fits = F.col(f"row.`{length_col}`").between(1, capacity)
    return placed.select("row.*", *[F.when(fits, F.col(c)).alias(c) for c in ("sequence_id", "offset")])
