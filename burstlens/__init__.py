"""burstlens: Spark jobs for water-pipe burst incident records.

The library loads incident rows from a table feed, from folders of uploaded
workbooks or from posted JSON records, cleans them into one canonical schema,
and computes data-quality profiles, per-officer / per-region / per-size
summaries, rankings, shares and calendar trends.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a cluster.
"""

from burstlens.schema import CANONICAL_FIELDS, CLEAN_COLUMNS

__all__ = ["CANONICAL_FIELDS", "CLEAN_COLUMNS"]
