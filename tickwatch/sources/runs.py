"""The list of finished runs that makes a folder of parts a lasting table.

Each run writes files into a part of its own and is listed last. Readers follow
the list, so written files never change and a run that fails half-way counts
for nothing. Runs of one store must not overlap in time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


def finished_runs(spark: SparkSession, store: str) -> list[Row]:
    """The finished runs in order, one short row each: number, run and part."""
    try:
        return spark.read.parquet(f"{store}/runs").orderBy("number").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def list_run(spark: SparkSession, store: str, number: int, run: str, part: str) -> None:
    """List a run whose part is completely written."""
    listed = spark.createDataFrame([(number, run, part)], "number int, run string, part string")
    listed.coalesce(1).write.mode("append").parquet(f"{store}/runs")
