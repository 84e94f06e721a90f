"""Near copies among embeddings, by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms; the greatest coordinate
and its sign name the nearest corner of a cross-polytope.  Several such corners make a
bucket, and a vector also enters the buckets of its next-best corners.  Close vectors share
a bucket with high probability; every pair that does is compared exactly.

Only buckets that hold several vectors are ever given the vectors themselves.  A large
bucket is cut into blocks, and each pair of blocks is one piece of work, so no task holds
a whole bucket.  Exact copies are counted once and compared once.  A pair that shares
several buckets counts in the first of them, so links are summed without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalgrid.llm.common import saved
from pedalgrid.llm.components import components
from pedalgrid.llm.vectors import by_size, packed_vectors

#: Vectors in a block of a large bucket, about.
BLOCK = 512


class CrossPolytopes:
    """Bucket keys of vectors: ``corners`` joined corners in each of ``tables`` tables, and
    there the ``probes`` buckets that a vector misses by least."""

    def __init__(self, tables: int, corners: int, probes: int, seed: int = 0):
        self.tables, self.corners, self.probes, self.seed = tables, corners, probes, seed

    def _turned(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        for sign in signs:
            x, half = x * sign, 1
            while half < x.shape[1]:
                pair = x.reshape(len(x), -1, 2, half)
                x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(len(x), -1)
                half *= 2
            x /= np.sqrt(x.shape[1])
        return x

    def keys(self, x: np.ndarray) -> np.ndarray:
        """A row for each vector: ``tables * (1 + probes)`` keys, those of a table side by side."""
        size = max(8, 1 << (x.shape[1] - 1).bit_length())
        x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
        rng = np.random.default_rng([self.seed, size])
        found = []
        for table in range(self.tables):
            key, moves, losses = np.full(len(x), table, np.int64), [], []
            for corner in range(self.corners):
                turned = self._turned(x, rng.choice([-1.0, 1.0], (3, size)))
                near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, : self.probes + 1]
                height = np.take_along_axis(turned, near, 1)
                code = (2 * near + (height < 0)) * (2 * size) ** corner * self.tables
                key += code[:, 0]
                moves.append(code[:, 1:] - code[:, :1])
                losses.append((np.abs(height[:, :1]) - np.abs(height[:, 1:])) ** 2)
            moves, losses = np.concatenate(moves, 1), np.concatenate(losses, 1)
            least = np.argsort(losses, axis=1, kind="stable")[:, : self.probes]
            found.append(np.column_stack([key, key[:, None] + np.take_along_axis(moves, least, 1)]))
        return np.concatenate(found, 1)


def whole_runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Rows that lie in runs with equal values of ``names``, passed on without cutting a run."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        last = np.ones(held.num_rows, bool)
        for name in names:
            values = held.column(name).to_numpy()
            last &= values == values[-1]
        cut = int(np.flatnonzero(~last).max(initial=-1)) + 1
        if cut:
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None:
        yield held


def lowest_linked(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the lowest that links ``i[k]``-``j[k]`` connect it with."""
    low = np.arange(n)
    while True:
        both, new = np.minimum(low[i], low[j]), low.copy()
        np.minimum.at(new, i, both)
        np.minimum.at(new, j, both)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def direction(x: np.ndarray) -> np.ndarray:
    """The vector in a size whose length can be computed; none for an empty or zero one."""
    most = np.abs(x).max(initial=0)
    if not most:
        return np.array([np.nan])
    return x if 1e-100 < most < 1e100 else x / most


def _links(table: pa.Table, least: float, tables: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For rows in runs of one piece of work: numbers of the linked rows, how many vectors each is
    newly linked with, and the number of the lowest row its links connect it with."""
    key, one, other, block, copies, kind = (table.column(c).to_numpy() for c in ("key", "one", "other", "block", "copies", "kind"))
    run = np.cumsum(np.diff(key, prepend=key[:1]).astype(bool) | np.diff(one, prepend=one[:1]).astype(bool) | np.diff(other, prepend=other[:1]).astype(bool))
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), "<i8").reshape(table.num_rows, tables, -1)
    for at, x in by_size(table.column("vector")):
        length = np.linalg.norm(x, axis=1)
        pairs, step = [np.zeros((2, 0), int)], 1
        while step < len(at):  # rows and those ``step`` places further on in the same run
            i = np.flatnonzero(run[at[:-step]] == run[at[step:]])
            if not len(i):
                break
            j, step = i + step, step + 1
            fit = ((one[at[i]] == other[at[i]]) | (block[at[i]] != block[at[j]])) & (kind[at[i]] == kind[at[j]])
            i, j = i[fit], j[fit]
            close = np.einsum("nd,nd->n", x[i], x[j]) >= least * (length[i] * length[j])
            i, j = i[close], j[close]
            shared = (keys[at[i]][:, :, :, None] == keys[at[j]][:, :, None]).any(3)
            new = np.where(shared, keys[at[i]], np.iinfo(np.int64).max).min((1, 2), initial=np.iinfo(np.int64).max) == key[at[i]]
            pairs.append(np.stack([i[new], j[new]]))
        i, j = np.concatenate(pairs, 1)
        count = np.bincount(i, copies[at[j]], len(at)) + np.bincount(j, copies[at[i]], len(at))
        linked = np.flatnonzero(count)
        yield at[linked], count[linked].astype(np.int64), at[lowest_linked(i, j, len(at))[linked]]


def vector_duplicates(vectors: DataFrame, least: float = 0.98, tables: int = 6, corners: int = 3, probes: int = 2) -> DataFrame:
    """Links between vectors with one label and a cosine of ``least`` or more: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and kept (true for that one).

    ``vectors`` has vec_id, embedding and label; other columns don't matter.  Every row is
    returned, repeated ones each.  Rows without label or id, and vectors that are null, empty,
    zero or hold null or non-finite components, link with nothing.  Repeated rows link with
    each other, and rows that share an id share a component.  An empty table gives no rows.

    With the default buckets a pair at 0.98 is missed about once in 100,000 times in 64
    components, closer pairs less often.  They suit up to about 100 million vectors a
    label; for more, raise ``corners`` by one, and ``tables`` by two to find as many.
    """
    hashes = CrossPolytopes(tables, corners, probes)
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = packed_vectors(vectors.select("vec_id", F.when(known, F.col("embedding")).alias("embedding"), F.xxhash64("label").alias("kind")),
                          "kind", change=direction, every_row=True)
    rows = saved(rows.withColumn("digest", F.unhex(F.md5(F.concat("vector", F.hex("kind").cast("binary"))))), "vectors")
    usable = rows.filter("digest is not null")
    classes = usable.groupBy("digest", "kind", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [b""] * batch.num_rows
            for at, x in by_size(batch.column("vector")):
                kind = batch.column("kind").to_numpy()[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                found = hashes.keys(x).astype(np.uint64) + kind[:, None]  # one set of buckets for each label
                for k, row in zip(at, found.astype("<i8"), strict=True):
                    keys[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], schema.names)

    schema = T.StructType([*classes.schema.fields, T.StructField("keys", T.BinaryType())])
    classes = saved(classes.mapInArrow(with_keys, schema), "classes")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = tables * (probes + 1)
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), "<i8")
            yield pa.RecordBatch.from_arrays([batch.column("digest").take(pa.array(np.arange(len(keys)) // each)), pa.array(keys)], ["digest", "key"])

    entries = saved(classes.select("digest", "keys").mapInArrow(buckets, "digest binary, key long"), "buckets")
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = entries.join(shared, "key").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    pieces = placed.select("digest", "key", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    pieces = pieces.select("digest", "key", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    work = pieces.join(classes, "digest").repartition("key", "one", "other").sortWithinPartitions("key", "one", "other", "first")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["key", "one", "other"]):
            first = table.column("first").to_numpy()
            for linked, count, root in _links(table, least, tables):
                yield pa.RecordBatch.from_arrays([table.column("digest").combine_chunks().take(pa.array(linked)), pa.array(first[linked]), pa.array(count),
                                                  pa.array(first[root])], ["digest", "first", "links", "root"])

    links = saved(work.mapInArrow(compare, "digest binary, first long, links long, root long"), "links")
    found = links.groupBy("digest").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("first").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    classes = classes.select("digest", "first", "copies").join(found, "digest", "left").join(groups, "first", "left")
    joined = usable.select("vec_id", "digest").join(classes.select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "digest")
    alone = rows.filter("digest is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.drop("digest").union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
