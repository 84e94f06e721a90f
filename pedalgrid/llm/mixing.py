"""Mixing sources to target weights by pivotal dependent rounding.

Every document should be taken a fractional number of times, the same for all documents of
a source.  Whole copies are dealt out by moving mass between two documents at a time until
one of them reaches a whole number; the other goes on to the next.  Mass is counted in
words, so a source's total never changes until its very last document is rounded.

Sources are cut into small random groups that settle on their own; each group leaves one
undecided document at most, and those meet in groups again, until one per source is left.
A source that holds most of the rows is thus spread over as many groups as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.llm.common import WORD, saved

#: Documents that settle together, on average.
GROUP = 200
#: Fractions nearer than this to a whole number count as whole.
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, source_size, n_docs, target.

    ``sizes`` has source and size.  Sources in the order of their names' code points, null
    last, have the weights in turn.  They share ``share`` times all words by weight; none
    gets more than ``most`` times its own, and what it can't take goes to the others by
    weight.  The windows below hold one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    # Sources fill up in the order of limit per weight.  A source is full if the words left
    # by those before it, shared among it and those after it, reach its limit.
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    per_weight = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    # Beyond the first source that isn't full the share only falls, as limits count in full.
    level = F.max(F.when(F.col("per_weight") * F.col("weight") < F.col("limit"), F.col("per_weight"))).over(everything)
    return (totals.withColumn("weight", weight).withColumn("limit", limit).withColumn("per_weight", per_weight)
            .withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "n_docs", "target"))


def _settle(units: Column, seed: int) -> Column:
    """Round an array of (size, unit, ..., part) in order; the last undecided one keeps its part.

    The undecided document is drawn to become whole or nothing, with its part as the chance
    of the former.  Each next document gives it words, or takes them, until one of the two
    is whole; the other goes on.  Long documents come first, so those after them can make
    up for their rounding, and what is left open in the end is short.
    """
    def rises(unit: Column) -> Column:
        return F.pmod(F.xxhash64(unit["unit"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30) < unit["part"]

    def state_of(unit: Column, done: Column) -> Column:
        return F.struct(unit.alias("open"), rises(unit).alias("rises"), done.alias("done"))

    def whole(part: Column) -> Column:
        return F.when(part < _EPS, 0.0).when(part > 1 - _EPS, 1.0).otherwise(part)

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        moved = F.when(state["rises"], F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])).otherwise(
            -F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"]))
        new_a = a.withField("part", whole(a["part"] + moved / a["size"]))
        new_b = b.withField("part", whole(b["part"] - moved / b["size"]))
        a_done, b_done = (u["part"].isin(0.0, 1.0) for u in (new_a, new_b))
        nobody = F.when(F.lit(False), b)
        return (F.when(a.isNull(), state_of(b, state["done"]))
                .when(a_done & b_done, state_of(nobody, F.concat(state["done"], F.array(new_a, new_b))))
                .when(a_done, state_of(new_b, F.concat(state["done"], F.array(new_a))))
                .otherwise(F.struct(new_a.alias("open"), state["rises"].alias("rises"), F.concat(state["done"], F.array(new_b)).alias("done"))))

    nothing = F.filter(units, lambda u: F.lit(False))
    start = state_of(F.get(nothing, F.lit(0)), nothing)
    return F.aggregate(units, start, step, lambda s: F.concat(s["done"], F.filter(F.array(s["open"]), lambda u: u.isNotNull())))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Columns: doc_id, source, size, source_size, target, copies, taken.  ``docs`` needs
    doc_id, source and text; other columns are ignored.  Null texts have no words and are
    never repeated.  Null is a source like any other.  Rows that repeat both id and source
    are decided one by one.  An empty table gives an empty mix.  The same rows give the
    same mix, however they are partitioned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, share, most), "targets")
    largest = targets.agg(F.max("n_docs")).first()[0] or 0

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    base = F.floor(times + _EPS)
    part = times - base
    # The table of sources joins by its own size: Spark broadcasts it only if it is small.
    units = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "n_docs", "target", base.alias("base"),
        F.when((part < _EPS) | (F.col("size") == 0), 0.0).otherwise(part).alias("part")))
    columns = ["doc_id", "source", "size", "source_size", "target", "base", "part"]
    decided = [units.filter("part = 0").select(columns)]
    unsettled = units.filter("part > 0")
    levels = max(1, math.ceil(math.log(max(2, largest), GROUP)))
    for level in range(levels):
        groups = F.ceil(F.col("n_docs") / float(GROUP ** (level + 1)))
        unit = F.struct(F.col("size"), F.xxhash64("doc_id", F.lit(seed)).alias("unit"), F.col("doc_id"), F.col("base"), F.col("part"))
        settled = saved(
            unsettled.groupBy("source", "source_size", "n_docs", "target", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), groups).alias("group"))
            .agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))  # long ones first, so that a short one stays open
            .select("source", "source_size", "n_docs", "target", F.explode(_settle(F.col("units"), seed + level)).alias("u"))
            .select("source", "source_size", "n_docs", "target", "u.doc_id", "u.size", "u.base", "u.part"), "settled")
        decided.append(settled.filter("part in (0, 1)").select(columns))
        unsettled = settled.filter("part > 0 and part < 1")
    last = F.pmod(F.xxhash64("doc_id", F.lit(~seed)), F.lit(1 << 30)) / float(1 << 30) < F.col("part")
    decided.append(unsettled.withColumn("part", last.cast("double")).select(columns))

    everything = decided[0]
    for more in decided[1:]:
        everything = everything.union(more)
    copies = (F.col("base") + F.col("part")).cast("int")
    return everything.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as decided, all columns kept."""
    plan = (mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
            .agg(F.max("copies").alias("_copies")).filter("_copies > 0"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
    return docs.join(plan, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))
