"""A lasting alert history that grows by the alerts it doesn't hold yet.

The history starts from a stored table, which stays as it is, and every run
adds a part with its new alerts. An alert id enters once, with the record that
arrived first, so appending the same records again appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from ..schemas import HISTORY_COLUMNS
from ..sources.runs import finished_runs, list_run
from .store import append_alert_history


def read_history(spark: SparkSession, store: str, start: DataFrame) -> DataFrame:
    """The stored table ``start`` and all that finished runs appended to it."""
    parts = [f"{store}/parts/{r.part}/appended" for r in finished_runs(spark, store)]
    history = start.select(*HISTORY_COLUMNS)
    return history.unionByName(spark.read.parquet(*parts).select(*HISTORY_COLUMNS)) if parts else history


def append_alerts(decoded: DataFrame, store: str, start: DataFrame, created_at=None,
                  arrival: Column | None = None) -> DataFrame:
    """Append the new alerts among decoded records; returns the rows appended.

    Records that lack a required field are written apart, with reasons.
    """
    spark = decoded.sparkSession
    number, part = len(finished_runs(spark, store)) + 1, uuid.uuid4().hex
    appended, rejected = append_alert_history(decoded, read_history(spark, store, start), created_at, arrival)
    appended.write.parquet(f"{store}/parts/{part}/appended")
    rejected.write.parquet(f"{store}/parts/{part}/rejected")
    list_run(spark, store, number, f"append {number}", part)
    return spark.read.parquet(f"{store}/parts/{part}/appended").select(*HISTORY_COLUMNS)
