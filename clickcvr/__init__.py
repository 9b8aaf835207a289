"""Conversion analytics for ad click logs on Spark.

The package profiles a click log, cleans it, derives per-day count, rate and
list-token features, and trains and scores a boosted-tree model of the
probability that a click becomes a purchase.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (time parts, list tokens, recodes, rates)
* ``sources``    readers and writers of the click log and its outputs
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, counts,
                 statistic maps, ranking, profiling, scaling, encoding)
* ``plans``      jobs that read the tables and compose operators
* ``streaming``  Structured Streaming versions of the ingest and the odds
"""

from clickcvr.config import LogConfig, PRESET

__all__ = ["LogConfig", "PRESET"]
