"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.common import saved


def both_ways(links: DataFrame) -> DataFrame:
    """Links (a, b) from either end, and from each end to itself; links of a node with itself alone are left out."""
    ends = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")]
    return links.filter("a != b").select(F.inline(F.array(*ends)))


def components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it is connected with: node, component.

    ``links`` has a and b.  Every pass points each node at the smallest node seen around
    it, then at that one's own smallest; the number of passes grows with the logarithm of
    the longest chain.  Only the number of changes reaches the driver.
    """
    # With a link to itself, a node sees its own component among those around it.
    both = saved(both_ways(links).distinct(), "links")
    known = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "components")
    while True:
        # Whoever pointed at a node follows it to what that node now sees.
        seen = both.join(known.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("component"), F.min("component").alias("seen"))
        hooks = seen.filter("seen < component").groupBy(F.col("component").alias("root")).agg(F.min("seen").alias("lower"))
        moved = seen.join(hooks, F.col("seen") == F.col("root"), "left").select(
            "node", F.coalesce("lower", "seen").alias("component"), (F.coalesce("lower", "seen") < F.col("component")).alias("changed"))
        moved = saved(moved, "components")
        known = moved.drop("changed")
        if moved.filter("changed").isEmpty():
            return known
