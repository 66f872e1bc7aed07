"""Near-duplicate vectors by lattice hashing.

Each vector is projected at random to eight dimensions and rounded to the
nearest point of the E8 lattice, the densest way to pack cells there.  It is
filed under that cell and under the neighbouring cells it lies closest to, in
several tables with projections of their own.  Vectors that meet in a cell are
compared by cosine.  A pair that meets several times counts the first time only,
which each task can tell from the cells that the two carry with them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged
from hopwatch.operators.components import connected_components
from hopwatch.llm.groups import whole_groups

TABLES, PROBES = 6, 3
#: Length of a projected unit vector on average; the cells' inner radius is 0.71.
SPREAD = 2.1
#: Vectors of one cell that a task compares with as many others at a time.
BLOCK = 1000
#: Vectors held by a task at a time.
HELD = 20_000


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8: steps from a lattice point to its neighbours."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-.5, .5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half)


ROOTS = _roots()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole or half coordinates with an even sum."""
    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        point[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        return point
    whole, half = even(x), even(x - .5) + .5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Cell hashes of unit vectors: by vector, table, and own cell before its neighbours.

    Vectors of different ``groups`` never share a hash.
    """
    dims = vectors.shape[1]
    out = np.empty((len(vectors), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        axes = np.linalg.qr(np.random.default_rng([dims, table]).normal(size=(max(dims, 8), 8)))[0][:dims]
        x = vectors @ axes * (SPREAD * np.sqrt(max(dims, 8) / 8))
        own = nearest_point(x)
        near = np.argpartition(-((x - own) @ ROOTS.T), PROBES, axis=1)[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + ROOTS[near]], axis=1)
        key = np.broadcast_to((groups.view(np.uint64) + np.uint64(dims * TABLES + table))[:, None],
                              points.shape[:2]).copy()
        for k in range(8):
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            key += (points[:, :, k] * 2).astype(np.int64).view(np.uint64)
        out[:, table] = (key ^ (key >> np.uint64(32))).view(np.int64)
    return out


def _filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with their cells; vectors without a direction are left out."""
    for batch in batches:
        ids, groups = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        lists = batch.column(2)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            values = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
            vectors = values.astype(np.float64).reshape(-1, int(size))
            with np.errstate(all="ignore"):
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            sound = np.isfinite(vectors).all(axis=1)
            rows, vectors = rows[sound], vectors[sound]
            if len(rows):
                found = cells(vectors, groups[rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array([c.tobytes() for c in found], pa.binary()),
                     pa.array(list(found.reshape(len(rows), -1)), pa.list_(pa.int64()))],
                    ["id", "vector", "cells", "keys"])


def _met_before(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """By pair and table, whether the two meet there: one's own cell is among the other's."""
    return ((one[:, :, :1] == two) | (one == two[:, :, :1])).any(axis=2)


def _links(least_cosine: float):
    def compare(key: np.ndarray, ids: np.ndarray, block: np.ndarray, within: np.ndarray, vectors: np.ndarray,
                found: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of row places in all groups of equal ``key``, which is sorted."""
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        for size in np.unique(sizes[sizes > 1]):
            own = starts[sizes == size]
            step = max(1, (1 << 22) // int(size) ** 2)
            for at in range(0, len(own), step):
                rows = own[at:at + step, None] + np.arange(size)
                near = vectors[rows]
                group, i, j = np.nonzero(near @ near.transpose(0, 2, 1) >= least_cosine)
                i, j = rows[group, i], rows[group, j]
                use = (ids[i] < ids[j]) & (within[i] | (block[i] != block[j]))
                yield np.stack([i[use], j[use]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "group", HELD):
            names = ("group", "id", "block", "within", "cell", "table")
            key, ids, block, within, cell, table = (rows[n].to_numpy() for n in names)
            packed = [rows[n].combine_chunks() for n in ("vector", "cells")]
            found = np.frombuffer(b"".join(packed[1].to_pylist()), np.int64).reshape(-1, TABLES, 1 + PROBES)
            widths = np.array([len(x.as_buffer()) for x in packed[0]])
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                vectors = np.frombuffer(b"".join(packed[0].take(pa.array(at)).to_pylist())).reshape(len(at), -1)
                for pair in compare(key[at], ids[at], block[at], within[at], vectors, found[at]):
                    i, j = at[pair]
                    here = table[i]
                    met = _met_before(found[i], found[j])
                    first = met.any(axis=1) & (met.argmax(axis=1) == here)
                    # In one table two may meet in both own cells: the smaller id's counts.
                    i_home, j_home = found[i, here, 0] == cell[i], found[j, here, 0] == cell[j]
                    both = (found[i, here, :1] == found[j, here]).any(axis=1)
                    first &= i_home | (j_home & ~both)
                    i, j = ids[i[first]], ids[j[first]]
                    if len(i):
                        yield _summary(i, j)
    return run


def _summary(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Per vector the number of new links, and one of them that keeps the pairs connected."""
    nodes, places = np.unique(np.r_[i, j], return_inverse=True)
    a, b = places[:len(i)], places[len(i):]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            break
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.bincount(places, minlength=len(nodes))),
                                       pa.array(nodes[least])], ["id", "links", "root"])


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one label are linked if their cosine is ``least_cosine`` or
    more.  ``component_id`` is the smallest id reachable over links, and the
    vector with that id is ``kept``.  Vectors without a label, of no length, or
    with null or non-finite values are linked with nothing.  Of rows that share
    an id the first in order of label and vector counts; ids are whole numbers,
    and rows without one are left out.  The search may miss a link; tests hold
    it to a share found of over 0.99.
    """
    rows = (vectors.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))).alias("v")))
    sound = (F.col("v.label").isNotNull() & F.col("v.vector").isNotNull()
             & ~F.coalesce(F.exists("v.vector", lambda x: x.isNull()), F.lit(True)))
    filed = staged(rows.filter(sound).select("id", F.xxhash64("v.label").alias("group"), "v.vector")
                   .mapInArrow(_filed, "id long, vector binary, cells binary, keys array<long>"), "filed-vectors")
    entries = (filed.select("id", F.posexplode("keys").alias("place", "cell"))
               .withColumn("table", F.floor(F.col("place") / (1 + PROBES)).cast("int")))
    crowds = (entries.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    met = (entries.join(crowds, "cell")
           .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
           .withColumn("other", other)
           .select(F.xxhash64("cell", low, high).alias("group"), "id", "block",
                   (low == high).alias("within"), "cell", "table"))
    linked = staged(met.join(filed.select("id", "vector", "cells"), "id")
                    .select("group", "id", "block", "within", "cell", "table", "vector", "cells")
                    .repartition("group").sortWithinPartitions("group")
                    .mapInArrow(_links(least_cosine), "id long, links long, root long"), "vector-links")
    counts = linked.groupBy("id").agg(F.sum("links").alias("n_links"))
    found = connected_components(linked.select("id", "root"))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(counts, "id", "left")
            .join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
