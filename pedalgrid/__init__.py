"""pedalgrid: station-availability analytics for bike-share networks on Apache Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
relational operators, so that Catalyst plans the whole job and nothing passes through
the driver.  The package is laid out as:

* ``functions``  – column expressions shared by the operators (rates, bands, rounding,
  distance, text matching, time slots);
* ``sources``    – typed reads of the stored tables, the landed feed and topic messages,
  and table publishing;
* ``operators``  – station, heatmap, statistics, recommendation, geo, cleaning and
  quality operators over whole tables;
* ``plans``      – end-to-end jobs: request replays, the ingestion cycle, publishing;
* ``streaming``  – Structured Streaming versions of the ingestion jobs.
"""

from pedalgrid.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
