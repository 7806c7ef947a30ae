"""Tallies of incidents add up, and every count table can be read from them.  All incidents are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from burstlens.operators import profile, ranking, summaries, trends
from burstlens.operators.clean import clean_incidents
from burstlens.plans.bundles import incident_counts
from burstlens.sinks import writers


def incidents(spark, n=600):
    draw = random.Random(8)
    dates = [None, "not a date", *(f"2024-{m:02d}-{d:02d} 10:00:00" for m in (1, 2) for d in (3, 9))]
    pick = lambda *values: draw.choice(values)
    rows = [
        (k, pick("a", "b"), pick("Ada", "Ben", "Cy", None), pick(*dates), pick("50", "100.0", None), pick("N", "S", ""), pick("Mill", None))
        for k in range(n)
    ]
    schema = "row_id long, source_file string, officer_name string, burst_date string, pipe_size string, region string, burst_location string"
    return clean_incidents(spark.createDataFrame(rows, schema))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_count_tables_from_the_tallies_of_two_loads(spark):
    df = incidents(spark)
    earlier, later = incident_counts(df.where("row_id < 400")), incident_counts(df.where("row_id >= 400"))
    counts = incident_counts(earlier.unionByName(later))
    assert rows(counts) == rows(incident_counts(df))
    for table in (
        profile.overview, profile.headline_figures, summaries.officer_summary, summaries.officer_pipe_size_counts,
        summaries.region_summary, summaries.region_report, trends.monthly_trend, ranking.top_officers,
    ):
        assert rows(table(counts)) == rows(table(df)), table.__name__
    assert rows(summaries.pipe_size_summary(df, counts=counts)) == rows(summaries.pipe_size_summary(df))


def test_distinct_values_are_not_found_by_multiplying_incidents(spark, small_folder):
    from burstlens import entrypoints as ep

    plan = ep.overview(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Expand") < plan.rindex("Aggregate [officer_name") < plan.index("Relation")


def test_csv_files_give_back_every_value(spark, scratch):
    odd = ['He said "no", twice', "two\nlines", "a\r\nb", " padded ", "back\\slash", 'ends with \\"', '"', "", ",", None, "é"]
    df = incidents(spark, len(odd)).withColumn("burst_location", F.element_at(F.array(*map(F.lit, odd)), F.col("row_id").cast("int") + 1))
    back = writers.read_csv(spark, writers.write_csv(df.repartition(3), f"{scratch}/csv"))
    assert rows(writers.csv_lines(back)) == rows(writers.csv_lines(df))
    assert {r.row_id: r.burst_location for r in back.collect()} == dict(enumerate(odd))
