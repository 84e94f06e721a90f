"""Near duplicates by a chosen-path set similarity join.

Each text is a set of word shingles, of which a signature keeps one minwise token for each
of many random orders.  From the root of a tree, a text goes on to the children named by a
few of its tokens; which ones are looked at depends on the path so far, and there are as
many on average as keep a pair at the wanted similarity together.  Texts that meet in a
small node are compared with each other.  Independent trees are repeated until a pair is
missed by all of them with a negligible chance.  Every link is confirmed on the full sets.

Large groups of similar texts stay together for many levels of a tree.  The members of a
large node are therefore compared with three of them first, one being the most typical: the
original, where the others are copies edited in different places.  A text with many links so
found is a hub.  Jaccard distance obeys the triangle inequality, so whatever is linked with a
hub's neighbours lies within twice the wanted distance of the hub.  The few such texts that
aren't connected yet are compared with all of its neighbours, on full sets and in blocks of a
bounded size.  With that, the neighbours are settled and leave the trees.  What remains of the
large nodes is less alike: up to a fixed number of members, signatures are compared exhaustively
and those that agree, directly or through others, are compared on full sets in the same kind of
blocks.  Beyond that it goes on through independent trees until the nodes are small enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalgrid.llm.common import saved, slices, utf8
from pedalgrid.llm.components import both_ways, components
from pedalgrid.llm.shingles import TOKENS, mixed, shingle_set, signature, similar

#: Members up to which a node is small.
SMALL = 24
#: Members up to which a node is compared exhaustively once hubs' neighbours have left it.
MEDIUM = 2000
#: Tokens whose lowest bits make a text's sketch.
SKETCH = 64
#: Bytes of shingle sets that are compared in one task at a time, on each side; each set counts for ``ROW`` more.
BLOCK, ROW = 1 << 21, 1 << 10
#: Bits for each id that somebody asks for, and at least and most for all of them; at most 8 MB.
ROOM, BITMAP_LEAST, BITMAP = 64, 1 << 20, 1 << 26
_ID = "doc_id"


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, the set's checksum in two halves, and its signature."""
    schema = T.StructType([docs.schema[_ID], *(T.StructField(n, T.LongType()) for n in ("n_shingles", "sum_1", "sum_2")),
                           T.StructField("signature", T.BinaryType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text in utf8(batch.column("text")):
                found = shingle_set(text, size)
                sums = found.sum(dtype=np.uint64), mixed(found + np.uint64(1)).sum(dtype=np.uint64)
                out.append((len(found), *np.array(sums, np.uint64).view(np.int64).tolist(), signature(found).tobytes() if len(found) else None))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(_ID), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], schema.names)

    return docs.select(_ID, "text").mapInArrow(rows, schema)


def branches(signatures: np.ndarray, start: np.ndarray, levels: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow rows of ``signatures`` from the nodes ``start`` down: row numbers and nodes reached."""
    row, node = np.arange(len(signatures)), start
    again = np.uint64(int((1 / similarity - 1) * (1 << 20)))
    for level in range(levels):
        chance = mixed(node + np.uint64(level + 1))
        two = (chance & np.uint64((1 << 20) - 1)) < again
        row = np.concatenate([row, row[two]])
        node = np.concatenate([node, node[two]])
        first = (chance >> np.uint64(40)) % np.uint64(TOKENS)
        other = first[two] + np.uint64(1) + (chance[two] >> np.uint64(24)) % np.uint64(TOKENS - 1)  # never the same child twice
        at = np.concatenate([first, other % np.uint64(TOKENS)])
        token = signatures[row, at.astype(np.int64)].astype(np.uint64)
        node = mixed(node * np.uint64(31) + (at << np.uint64(16)) + token)
    return row, node


def _nodes(texts: DataFrame, trees: range, levels: int, similarity: float) -> DataFrame:
    """node, text and sketch: every node that each text reaches in the trees, from their
    roots or from the column ``node``."""
    inner = "node" in texts.columns
    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("text", texts.schema["text"].dataType), T.StructField("sketch", T.LongType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, TOKENS)
            sketch = np.packbits((found[:, :SKETCH] & 1).astype(np.uint8), axis=1).view(np.int64).ravel()
            for tree in trees:
                root = np.full(len(found), mixed(np.array([tree + 1], np.uint64))[0])
                if inner:
                    root = mixed(batch.column("node").to_numpy().view(np.uint64) + root)
                row, node = branches(found, root, levels, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("text").take(pa.array(row)), pa.array(sketch[row])], schema.names)

    return texts.mapInArrow(rows, schema)


def _shared(nodes: DataFrame) -> DataFrame:
    """Rows of nodes that more than one text reaches; most nodes have a single one.  Every row is shuffled once."""
    return nodes.withColumn("n", F.count("*").over(Window.partitionBy("node"))).filter("n > 1").drop("n")


def _place(key: str, size: int) -> Column:
    """The bit of an id in a bitmap of ``size`` bits."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(size))


def _marks(pairs: DataFrame) -> np.ndarray:
    """A bitmap of the ids in ``pairs``, as large as their number asks for: it passes through the driver."""
    size = min(max(1 << (2 * ROOM * pairs.count()).bit_length(), BITMAP_LEAST), BITMAP)
    bits = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(_place("id", size).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 15).alias("word")).agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect()
    marks = np.zeros(size // 8, np.uint8)
    for r in words:
        marks[r.word * 4096 : (r.word + 1) * 4096] = np.frombuffer(bytes(r.bits), np.uint8)
    return marks


def _among(rows: DataFrame, key: str, pairs: DataFrame, make: Callable = iter, schema: T.StructType | None = None) -> DataFrame:
    """Rows whose ``key`` may occur in ``pairs``: all that do, and few others.

    Ids are marked in a bitmap of a bounded size, so rows that nobody asks for are dropped
    where they are read instead of being shuffled for a join.  ``make`` turns batches of the
    others into batches of ``schema`` in the same pass, so that a task holds one Python worker.
    """
    marks = _marks(pairs)
    bit = _place(key, 8 * len(marks))
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)))

    return rows.withColumn("_bit", bit).mapInArrow(lambda batches: make(marked(batches)), schema or rows.schema)


def _least(similarity: float) -> float:
    """The share of tokens in common that texts of this similarity have at least: five deviations less."""
    return similarity - 5 * (similarity * (1 - similarity) / TOKENS) ** 0.5


def _likely(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose signatures agree about as often as ``similarity`` asks."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, TOKENS) for c in ("sign_a", "sign_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(1) >= _least(similarity)))

    signed = saved(_among(texts.select("text", "signature"), "text", pairs), "signed")
    return (pairs.join(signed.toDF("a", "sign_a"), "a").join(signed.toDF("b", "sign_b"), "b")
            .mapInArrow(check, pairs.select("a", "b").schema))


def _full_sets(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """doc_id and ``found``, the full shingle set, of the documents in ``pairs`` and few others."""
    def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_set(text, size).astype("<u8").tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column(_ID), pa.array(found, pa.binary())], [_ID, "found"])

    schema = T.StructType([docs.schema[_ID], T.StructField("found", T.BinaryType())])
    return saved(_among(docs.select(_ID, "text"), _ID, pairs, set_rows, schema), "sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("set_a"), batch.column("set_b"), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([similar(x.as_py(), y.as_py(), percent) for x, y in sides], pa.bool_()))

    sets = _full_sets(pairs, docs, size)
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .mapInArrow(check, pairs.select("a", "b").schema))


def _hubs(links: DataFrame) -> DataFrame:
    """text and hub: of the linked texts with many links, the one that has most of them."""
    both = both_ways(links).toDF("text", "hub")
    hubs = both.groupBy("hub").agg(F.count_if(F.col("text") != F.col("hub")).alias("degree")).filter(F.col("degree") > SMALL)
    return both.join(hubs, "hub").groupBy("text").agg(F.max(F.struct("degree", "hub")).alias("top")).select("text", "top.hub")


def _apart(nodes: DataFrame, parts: DataFrame, held: DataFrame) -> DataFrame:
    """Members of the nodes in ``held`` that aren't connected with all of the hubs there, with their part.

    Most members of a hub's nodes belong to it already; they go before any is paired with hubs.
    """
    ends = held.groupBy("node").agg(F.min("hub_part").alias("low"), F.max("hub_part").alias("high")).alias("ends")
    members = nodes.join(parts, "text", "left").alias("members")
    apart = F.col("part").isNull() | (F.col("part") != F.col("low")) | (F.col("part") != F.col("high"))
    return members.join(ends, (F.col("members.node") == F.col("ends.node")) & apart, "left_semi")


def _around(hubs: DataFrame, nodes: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """text and hub: texts that may be linked with a hub's neighbours, but aren't connected with them."""
    parts = known.toDF("text", "part")
    sketches = nodes.join(hubs.select(F.col("hub").alias("text")).distinct(), "text").groupBy("text").agg(F.min("sketch").alias("hub_sketch"))
    centres = sketches.join(parts, "text").toDF("hub", "hub_sketch", "hub_part")
    held = saved(nodes.join(hubs, "text").select("node", "hub").distinct().join(centres, "hub"), "held")
    apart = F.col("part").isNull() | (F.col("part") != F.col("hub_part"))
    return _apart(nodes, parts, held).join(held, "node").filter(apart & _near("sketch", "hub_sketch", 2 * similarity - 1)).select("text", "hub").distinct()


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` shares with each set of ``right``."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    owner = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    shared = np.intersect1d(*flat)
    counts = np.zeros((len(left), len(right)), np.float32)
    at = [np.searchsorted(shared, f) for f in flat]
    real = [np.append(shared, np.uint64(0))[a] == f if len(shared) else np.zeros(len(f), bool) for a, f in zip(at, flat, strict=True)]
    for start in range(0, len(shared), 2048):
        some = []
        for k, sets in enumerate((left, right)):
            here = real[k] & (at[k] >= start) & (at[k] < start + 2048)
            held = np.zeros((len(sets), 2048), np.float32)
            held[owner[k][here], at[k][here] - start] = 1
            some.append(held)
        counts += some[0] @ some[1].T
    return counts


def first_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked row of a matrix with its first column."""
    rows = np.flatnonzero(linked.any(1))
    return rows, linked[rows].argmax(1)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that connect all that ``linked`` connects, fewer than its rows and columns together."""
    free_rows, free_columns = linked.any(1), linked.any(0)
    found = [np.zeros((2, 0), np.int64)]
    while free_rows.any():
        rows = np.flatnonzero(free_rows)[:1]
        free_rows[rows] = False
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(0) & free_columns)
            free_columns[columns] = False
            found.append(np.stack([rows[linked[np.ix_(rows, columns)].argmax(0)], columns]))
            rows = np.flatnonzero(linked[:, columns].any(1) & free_rows)
            free_rows[rows] = False
            if len(rows):
                found.append(np.stack([rows, columns[linked[np.ix_(rows, columns)].argmax(1)]]))
    return tuple(np.concatenate(found, axis=1))


def _met(near: DataFrame, around: DataFrame, sets: DataFrame, percent: int, choose: Callable, same: bool = False) -> DataFrame:
    """Links (a, b) of the texts ``around`` a hub with those ``near`` it, on full sets and in blocks.

    ``choose`` picks which links of a block are kept.  With ``same``, both sides are the same texts.
    """
    sets = sets.withColumnRenamed(_ID, "text")
    sides = [saved(side.select("text", "hub").join(sets, "text"), "side") for side in ((near,) if same else (near, around))]
    sides = [sides[0], sides[-1].toDF(*sides[-1].columns)]  # columns of its own, also where both are the same
    blocks = [side.groupBy("hub").agg(F.ceil(F.sum(F.length("found") + ROW) / BLOCK).cast("int").alias(name)) for side, name in zip(sides, ("n_x", "n_y"), strict=True)]
    counts = blocks[0].join(blocks[1], "hub")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("text"), F.col(f"n_{own}")).cast("int")
        return (side.join(counts, "hub").withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)))
                .filter("x <= y" if same else "true").select("hub", "x", "y", "text", "found").groupBy("hub", "x", "y"))

    kind = near.schema["text"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def meet(x: pa.Table, y: pa.Table) -> pa.Table:
        ids = [side.column("text").combine_chunks() for side in (x, y)]
        if not x.num_rows or not y.num_rows:
            return pa.table([ids[1].slice(0, 0), ids[0].slice(0, 0)], schema.names)
        found = [[np.frombuffer(s, "<u8") for s in side.column("found").to_pylist()] for side in (x, y)]
        both = common_counts(found[1], found[0])
        sizes = [np.array([len(s) for s in f]) for f in found]
        rows, columns = choose(100 * both >= percent * (sizes[1][:, None] + sizes[0] - both))
        return pa.table([ids[1].take(pa.array(rows)), ids[0].take(pa.array(columns))], schema.names)

    return dealt(sides[0], "x", "y").cogroup(dealt(sides[1], "y", "x")).applyInArrow(meet, schema).filter("a != b")


def _settled(hubs: DataFrame, around: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) of the texts ``around`` hubs with the hubs' neighbours, at most one for each text and block."""
    near = saved(hubs.join(around.select("hub").distinct(), "hub", "left_semi"), "near")
    sets = _full_sets(near.select("text", "hub").union(around.select("text", "hub")).toDF("a", "b"), docs, size)
    return _met(near, around, sets, percent, first_links)


def _crowded(nodes: DataFrame, known: DataFrame | None) -> DataFrame:
    """Members of nodes that hold texts not connected yet: node, n, text, sketch, part, low, high.

    ``part`` is the group a text belongs to so far, ``low`` and ``high`` are the members of
    the node whose groups come first and last.
    """
    crowded = nodes.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    members = nodes.join(crowded, "node")
    if known is None:
        members = members.withColumn("part", F.col("text"))
    else:
        members = members.join(known.toDF("text", "part"), "text", "left").withColumn("part", F.coalesce("part", "text"))
    members = saved(members, "members")
    member = F.struct("part", "text", "sketch")
    ends = members.groupBy("node").agg(F.min(member).alias("low"), F.max(member).alias("high")).filter("low.part != high.part")
    return members.join(ends, "node")


def _typical(large: DataFrame) -> DataFrame:
    """node and ``middle``: the member whose sketch is closest to the bits that most members have."""
    votes = [F.sum(F.shiftright("sketch", k).bitwiseAND(F.lit(1))) for k in range(SKETCH)]
    bits = [F.when(2 * F.col("votes")[k] > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")) for k in range(SKETCH)]
    usual = large.groupBy("node").agg(F.count("*").alias("n"), F.array(*votes).alias("votes")).select("node", reduce(Column.bitwiseOR, bits).alias("usual"))
    off = F.bit_count(F.col("sketch").bitwiseXOR(F.col("usual")))
    return large.join(usual, "node").groupBy("node").agg(F.min_by(F.struct("part", "text", "sketch"), F.struct(off, "text")).alias("middle"))


def _near(x: str, y: str, similarity: float) -> Column:
    """Whether two sketches may be those of texts as similar as ``similarity``.

    Lowest bits of minwise tokens differ in half the share of elements not in common.  Pairs
    that differ in five deviations more than ``similarity`` allows are left out at once.
    """
    odds = (1 - similarity) / 2
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= int(SKETCH * odds + 5 * (SKETCH * odds * (1 - odds)) ** 0.5)


def _alike(members: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """text and hub: members of a node whose signatures agree enough with others not connected yet.

    ``hub`` is the first text of those that agree, directly or through others, so a member has
    one row however many it agrees with.  Every node, of at most ``MEDIUM`` members, is compared
    exhaustively inside one task.
    """
    kind = signed.schema["text"].dataType

    def compare(node: pa.Table) -> pa.Table:
        node = node.sort_by("text")
        ids = node.column("text").combine_chunks()
        found = np.frombuffer(b"".join(node.column("signature").to_pylist()), "<u2").reshape(-1, TOKENS)
        part = node.column("part").combine_chunks().dictionary_encode().indices.to_numpy()
        first = np.arange(len(found))
        for k in range(len(found) - 1):
            other = np.flatnonzero(((found[k + 1 :] == found[k]).mean(1) >= _least(similarity)) & (part[k + 1 :] != part[k])) + k + 1
            if (first[other] != first[k]).any():
                joined = np.unique(first[np.append(other, k)])
                first[np.isin(first, joined)] = joined[0]
        rows = np.flatnonzero(np.bincount(first, minlength=len(first))[first] > 1)
        return pa.table([ids.take(pa.array(rows)), ids.take(pa.array(first[rows]))], ["text", "hub"])

    return members.select("node", "text", "part").join(signed, "text").groupBy("node").applyInArrow(
        compare, T.StructType([T.StructField("text", kind), T.StructField("hub", kind)])).distinct()


def _pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (text, other) to compare: all of small nodes, three members with the rest in large ones."""
    large = members.filter(F.col("n") > SMALL)
    tied = (large.join(_typical(large), "node").select("text", "part", "sketch", F.explode(F.array_distinct(F.array("low", "high", "middle"))).alias("end"))
            .filter("part != end.part").filter(_near("sketch", "end.sketch", similarity)).select("text", F.col("end.text").alias("other")))
    small = members.filter(F.col("n") <= SMALL).groupBy("node").agg(F.collect_list(F.struct("text", "part", "sketch")).alias("all"))
    return tied.union(small.select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
                      .filter("x.text > y.text and x.part != y.part").filter(_near("x.sketch", "y.sketch", similarity))
                      .select(F.col("x.text").alias("text"), F.col("y.text").alias("other")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, trees: int = 16, levels: int = 6, inner: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of ``size``-word shingles share at least ``percent``
    percent of their union.  component_id is the smallest id reachable over links, and
    ``kept`` marks the document that has it.  Texts without words, null ones included, are
    linked with nothing.  Large nodes go on through ``inner`` trees each.  Columns other than doc_id and text are ignored.  Rows should have
    ids of their own: rows that repeat an id end up in one component only if their texts do.
    """
    docs = docs.select(_ID, "text")
    sets = saved(_sets(docs, size), "shingles")
    checksum = ["sum_1", "sum_2", "n_shingles"]
    # Equal sets are one text; its smallest id stands for it.
    texts = saved(sets.filter("n_shingles > 0").groupBy(checksum).agg(
        F.min(_ID).alias("text"), F.count("*").alias("copies"), F.min("signature").alias("signature")), "texts")
    similarity = percent / 100
    links, known, tried = None, None, None

    def compare(some: DataFrame) -> None:
        """Confirm pairs not tried before and connect what they link."""
        nonlocal links, known, tried
        pairs = some.select(F.greatest("text", "other").alias("a"), F.least("text", "other").alias("b")).distinct()
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "tried")
        tried = pairs if tried is None else tried.union(pairs)
        found = saved(_confirmed(saved(_likely(pairs, texts, similarity), "pairs"), docs, size, percent), "confirmed")
        links = found if links is None else links.union(found)
        if known is None or not found.isEmpty():
            known = components(links)

    signed = texts.select("text", "signature")
    settled = signed.select("text", F.col("text").alias("hub")).limit(0)

    def settle() -> None:
        """Find all links of the neighbours of new hubs, which then need no more comparisons."""
        nonlocal links, known, settled
        hubs = saved(_hubs(links).join(settled, "text", "left_anti"), "hubs")
        if hubs.isEmpty():
            return
        around = saved(_around(hubs, nodes, known, similarity), "around")
        if not around.isEmpty():
            links = links.union(saved(_settled(hubs, around, docs, size, percent), "settled"))
            known = components(links)
        settled = settled.union(hubs)

    first = saved(_shared(_nodes(signed, range(2), levels, similarity)), "nodes")
    compare(_pairs(saved(_crowded(first, known), "crowded"), similarity))
    others = saved(_shared(_nodes(signed, range(2, trees), levels, similarity)), "nodes")
    nodes = first.union(others)
    settle()
    deeper = others
    while True:
        members = saved(_crowded(deeper.join(settled, "text", "left_anti"), known), "crowded")
        compare(_pairs(members, similarity))
        settle()  # an original missed so far would leave all its copies to the next comparison
        larger = members.filter(F.col("n") > SMALL).select("node", "text", "sketch").join(settled, "text", "left_anti")
        members = saved(_crowded(larger, known), "crowded")
        alike = saved(_alike(members.filter(F.col("n") <= MEDIUM), signed, similarity), "alike")
        if not alike.isEmpty():
            full = _full_sets(alike.toDF("a", "b"), docs, size)
            links = links.union(saved(_met(alike, alike, full, percent, spanning_links, same=True), "met"))
            known = components(links)
        large = members.filter(F.col("n") > MEDIUM).select("node", "text")
        if large.isEmpty():
            break
        deeper = saved(_nodes(large.join(signed, "text"), range(inner), levels // 2, similarity), "nodes")
    copied = texts.filter("copies > 1").select(*checksum, "text")
    named = (sets.join(saved(copied, "copied"), checksum, "left")
             .withColumn("text", F.coalesce("text", _ID)).drop("signature"))
    return (named.join(known.toDF("text", "component_id"), "text", "left")
            .withColumn("component_id", F.coalesce("component_id", "text"))
            .select(_ID, "n_shingles", "component_id", (F.col(_ID) == F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    dropped = near_duplicates(docs, **options).filter(~F.col("kept")).select(_ID).distinct()
    return docs.join(dropped, _ID, "left_anti").select(*docs.columns)
