"""The three input tables of a hierarchy store, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TBOX_COLUMNS = ("src", "line_no", "line")
ABOX_COLUMNS = ("src", "line_no", "line", "loaded_at")
QUERY_COLUMNS = ("query_id", "concept", "submitted_at")


@dataclass(frozen=True)
class SourceTables:
    """Hierarchy lines, fact lines and the query workload."""

    tbox_lines: DataFrame
    abox_lines: DataFrame
    type_queries: DataFrame


def _read(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(c) for c in columns])


def read_source_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Open ``tbox_lines``, ``abox_lines`` and ``type_queries`` below ``folder``.

    Reading is lazy: columns a job does not use are pruned from the scan.
    """
    return SourceTables(
        tbox_lines=_read(spark, folder, "tbox_lines", TBOX_COLUMNS),
        abox_lines=_read(spark, folder, "abox_lines", ABOX_COLUMNS),
        type_queries=_read(spark, folder, "type_queries", QUERY_COLUMNS),
    )
