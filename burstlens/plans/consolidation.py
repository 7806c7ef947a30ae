"""One incident table from all sources: the table feed, uploaded workbooks and posted records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.insights import spelling_variants
from burstlens.plans.bundles import materialize

NAMES = ("officer_name", "region", "pipe_size")
INCIDENT = ("officer_name", "burst_date", "pipe_size", "region", "burst_location")


def unify_spellings(df: DataFrame) -> DataFrame:
    """``df`` with every officer, region and size in its most used spelling.

    Only names that change are looked up.  They are stored first, so Spark knows
    their size: it broadcasts few and shuffles many.
    """
    changed = materialize(spelling_variants(df).where("value <> main_value").select("field", "value", "main_value"))
    columns = df.columns
    for name in NAMES:
        main = changed.where(F.col("field") == name).select(F.col("value").alias(name), "main_value")
        df = df.join(main, name, "left").withColumn(name, F.coalesce("main_value", name)).drop("main_value")
    return df.select(*columns)


def consolidated_incidents(sources: dict[str, DataFrame]) -> DataFrame:
    """Each incident of the cleaned ``sources`` once, with ``<source>_rows``, the
    rows of every source that it stands for.

    Names are spelled one way across all sources before rows are compared; rows
    are one incident when all five fields are equal, undated ones included.
    """
    rows = [df.select(*INCIDENT, F.lit(name).alias("origin")) for name, df in sources.items()]
    together = materialize(reduce(DataFrame.unionByName, rows))
    counts = [F.count_if(F.col("origin") == name).alias(f"{name}_rows") for name in sources]
    return unify_spellings(together).groupBy(*INCIDENT).agg(*counts)
