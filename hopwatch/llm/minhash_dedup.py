"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature keeps 16 bits of each of 64 minima.  Two documents whose signatures
differ in at most ``MOST_ERRORS`` places agree, by the pigeonhole principle, in
all but one place of at least one chunk.  Each chunk is therefore indexed once
per place left out, and every pair within the distance meets under some key.
Documents as similar as 0.8 stay within it but for about one pair in 10,000.

Pairs are then confirmed on the full shingle sets.  Exact copies count as one
document throughout, and no key emits all pairs of its documents: they are
compared with two of them first.  What that leaves apart is compared in blocks,
where a task holds the sets and returns links only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged
from hopwatch.operators.components import connected_components
from hopwatch.llm.groups import whole_groups
from hopwatch.llm.text import ascii_lower, words

PLACES = 64
MOST_ERRORS = 25
#: With 13 chunks, 25 errors leave one chunk with a single error at most.
CHUNKS = np.array_split(np.arange(PLACES), MOST_ERRORS // 2 + 1)
#: Documents that a task compares with as many others at a time.
BLOCK = 500
#: Words handled at a time, which bounds a task's memory.
SLICE_WORDS = 1 << 20

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(hashes: pa.ListArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each list of word hashes.

    A list shorter than ``size`` is one shingle; an empty one has none.
    """
    flat = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
    offsets = hashes.offsets.to_numpy()
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        own = flat[start:end]
        width = min(size, len(own))
        if not width:
            yield own
            continue
        rolled = np.full(len(own) - width + 1, width, np.uint64)
        for k in range(width):
            rolled = _mix(rolled + own[k:len(own) - width + 1 + k])
        yield np.unique(rolled)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``PLACES`` 16-bit values for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), PLACES), np.uint16)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(flat * factor, starts)
        out[:, k] = (least >> np.uint64(16)).astype(np.uint16)
    return out


def _summaries(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signed = [], [], []
            held, held_words = [], 0

            def flush():
                signed.extend(row.tobytes() for row in signatures(held))
                held.clear()

            for own in shingle_sets(batch.column(1), size):
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                # An empty set gets some signature, which nothing reads.
                held.append(own if len(own) else np.zeros(1, np.uint64))
                held_words += len(own)
                if held_words > SLICE_WORDS:
                    flush()
                    held_words = 0
            if held:
                flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signed, pa.binary())], ["id", "n_shingles", "digest", "signature"])
    return run


def _index_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node under the hashes of its chunks, one place left out at a time."""
    for batch in batches:
        nodes = batch.column(0).to_numpy(zero_copy_only=False)
        signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, PLACES)
        for chunk in CHUNKS:
            for left_out in chunk:
                key = np.full(len(nodes), left_out + 1, np.uint64)
                for place in chunk[chunk != left_out]:
                    key = _mix(key + signed[:, place])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(nodes)], ["key", "node"])


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures are within the distance."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, PLACES)
                    for k in (2, 3))
        near = (one != two).sum(axis=1) <= MOST_ERRORS
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.tobytes() for own in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                merged = np.sort(np.concatenate([one, two]), kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (len(merged) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    share at least ``percent`` per cent of their union.  ``component_id`` is the
    smallest id reachable over links; the document with that id is ``kept``.
    A text of fewer words is one shingle.  Documents without words, or with null
    text, are linked with nothing and kept.  Repeated rows are copies of each
    other and all of them are kept or none.  The ids are whole numbers; a row
    without one is kept only if no row with an id is linked to it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = staged(_hashed(texts).mapInArrow(_summaries(shingle_words),
                                            "id long, n_shingles long, digest binary, signature binary"), "signatures")
    # Documents with one set are one node, named by the smallest id.
    nodes = staged(rows.filter("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("node"))
                   .filter("node is not null"), "nodes")
    signed = staged(rows.filter("n_shingles > 0").select("id", "digest", "signature").join(nodes, "digest")
                    .filter("id = node").select("node", "signature"), "node-signatures")
    keys = signed.mapInArrow(_index_keys, "key long, node long")
    ends = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    shared = staged(keys.join(ends, "key"), "shared-keys")
    # By sort-merge join at every size, so that what is moved grows evenly with the input.
    meeting = shared.select(F.col("node").alias("id")).distinct().hint("merge")
    sets = staged(_hashed(texts.join(meeting, "id", "left_semi"))
                  .mapInArrow(_sets(shingle_words), "node long, shingles binary"), "shingle-sets")

    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        return (pairs.join(table.select(F.col("node").alias("a"), F.col(column).alias("one")), "a")
                .join(table.select(F.col("node").alias("b"), F.col(column).alias("two")), "b")
                .select("a", "b", "one", "two"))

    first = (shared.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("node").alias("b")),
                                             F.struct(F.col("node").alias("a"), F.col("high").alias("b")))).alias("p"))
             .select("p.*").filter("a < b").distinct())
    near = staged(both(first, signed, "signature").mapInArrow(_near, "a long, b long"), "near-pairs")
    links = both(near, sets, "shingles").mapInArrow(_confirmed(percent), "a long, b long")
    found = staged(connected_components(links), "first-components")
    joined = connected_components(found.union(_links_across(shared, found, sets, percent)))
    placed = nodes.join(joined, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return (rows.select("id", "n_shingles", "digest").join(placed, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def _hashed(texts: DataFrame) -> DataFrame:
    return texts.select("id", F.transform(words(ascii_lower(F.col("text"))), lambda w: F.xxhash64(w)).alias("words"))


def _links_across(shared: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that have a key in common, one per document and component.

    Components that meet under some key form a cluster.  Its documents outside the
    largest component are compared with all others, in blocks of ``BLOCK``.
    """
    placed = (shared.select("key", "node").join(found, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    edges = (placed.join(open_keys.filter("low < high"), "key").select("low", "component").distinct())
    clusters = connected_components(edges).select(F.col("node").alias("component"),
                                                  F.col("component").alias("cluster"))
    members = staged(placed.select("node", "component").distinct().join(clusters, "component"), "cluster-members")
    sizes = (members.groupBy("cluster", "component").agg(F.count("*").alias("n"))
             .groupBy("cluster").agg(F.sum("n").alias("n"), F.max_by("component", "n").alias("largest"))
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return staged(
        members.join(sizes, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("cluster", low, high).alias("group"), "node", "component", "block",
                (low == high).alias("within"), (F.col("component") != F.col("largest")).alias("small"))
        .join(sets, "node").select("group", "node", "component", "block", "within", "small", "shingles")
        .repartition("group").sortWithinPartitions("group")
        .mapInArrow(_compared(percent), "a long, b long"), "links-across")


def _compared(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "group", 2 * BLOCK):
            group, node, component, block, within, small = (rows[k].to_numpy() for k in range(6))
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            shingles = rows["shingles"].combine_chunks()
            a, b = [], []
            for start, end in zip(starts, np.r_[starts[1:], len(group)], strict=True):
                own = slice(start, end)
                if not small[own].any():
                    continue
                sets = [np.frombuffer(shingles[k].as_buffer(), np.uint64) for k in range(start, end)]
                sizes = np.array([len(x) for x in sets])
                codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
                firsts = np.cumsum(np.r_[0, sizes[:-1]])
                held = np.zeros(codes.max() + 1, np.int32)
                for k in np.flatnonzero(small[own]):
                    mine = codes[firsts[k]:firsts[k] + sizes[k]]
                    held[mine] = 1
                    both = np.add.reduceat(held[codes], firsts)
                    held[mine] = 0
                    linked = (100 * both >= percent * (sizes + sizes[k] - both)) & (component[own] != component[start + k])
                    linked &= within[own] | (block[own] != block[start + k])
                    places = np.flatnonzero(linked)
                    places = places[np.unique(component[own][places], return_index=True)[1]]
                    a += [node[start + k]] * len(places)
                    b += node[own][places].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run
