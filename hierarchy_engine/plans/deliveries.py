"""Jobs about when facts were exported and loaded, and how late deliveries shape answers.

Fact files are named ``abox/<YYYY-MM-DD>/...`` after their export day. Most
files load within the hour, some weeks later; these jobs measure that and show
which answers depend on late files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators.answers import closure_subconcepts
from hierarchy_engine.plans.context import HierarchyRun
from hierarchy_engine.plans.indexes import _closure

# An ISO date anywhere in the source path names the export day.
EXPORT_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})"
# A line loaded later than this many hours after its export day began is late.
LATE_AFTER_HOURS = 48


def export_day(src: Column) -> Column:
    """The export day in a source path, or null when the path names none."""
    day = F.regexp_extract(src, EXPORT_DAY_PATTERN, 1)
    return F.when(day != "", F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date"))


def answer_counts_by_export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows per resolved workload query and export day of the matching fact lines."""
    run = HierarchyRun(spark, tables_dir, "answer_counts_by_export_day")
    dated = run.facts.withColumn("export_day", export_day(F.col("src")))
    per_concept_day = dated.groupBy("concept", "export_day").agg(F.count(F.lit(1)).alias("n_facts"))
    members = closure_subconcepts(run.workload, _closure(run))
    return (
        members.join(per_concept_day, "concept")
        .groupBy("query_id", "export_day")
        .agg(F.sum("n_facts").cast("long").alias("n_matches"))
    )


def fact_load_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export day: kept fact lines, lines loaded late, lines without a load time, largest delay."""
    run = HierarchyRun(spark, tables_dir, "fact_load_delays")
    day = export_day(F.col("src"))
    delay_hours = (F.unix_timestamp("loaded_at") - F.unix_date(day) * 86400) / F.lit(3600.0)
    dated = run.facts.select(day.alias("export_day"), delay_hours.alias("delay_hours"), "loaded_at")
    return dated.groupBy("export_day").agg(
        F.count(F.lit(1)).cast("long").alias("n_facts"),
        F.count(F.when(F.col("delay_hours") > LATE_AFTER_HOURS, 1)).cast("long").alias("n_late"),
        F.count(F.when(F.col("loaded_at").isNull(), 1)).cast("long").alias("n_unloaded"),
        F.round(F.max("delay_hours"), 3).alias("max_delay_hours"),
    )
