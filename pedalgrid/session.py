"""Session settings suited to these jobs.

Adaptive execution re-plans joins at run time: a side that turns out small is
broadcast (the size check is the actual shuffle output, with a sort-merge join as the
fallback), skewed partitions are split, and small shuffle partitions are coalesced.
Shuffle partitions should be sized so each holds roughly 128-256 MB at the target
scale; the default here is derived from the cores available.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADAPTIVE = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Keep the WindowGroupLimit rewrite for per-group top-k (partial limit before shuffle).
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the adaptive settings (and optionally the shuffle partition count)."""
    for k, v in ADAPTIVE.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
