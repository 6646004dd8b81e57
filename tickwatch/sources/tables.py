"""Reading and writing the stored tables.

Tables are Parquet folders or files named after the table. Readers select
only what a job needs; Catalyst prunes columns and pushes filters into the
scan, so callers should filter and project right after reading.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_utc

TABLES = (
    "trade_ticks", "trade_messages", "alert_messages", "instruments",
    "instrument_feed", "daily_bars", "alert_history", "model_versions",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table from the folder ``root``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables to SQL under their names (session-scoped temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", files_per_partition: int | None = None,
                bucket_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Write a table as Parquet, partitioned when asked.

    Overwrites use dynamic partition overwrite, so only the partitions present
    in ``df`` are replaced. Never point ``path`` at a table that ``df`` reads.

    Written straight from a shuffle on another key, every task would put a
    file into every partition. ``files_per_partition`` bounds that: rows are
    first spread over ``(partition, hash(bucket_by) mod files_per_partition)``,
    which also splits a heavy partition over several tasks. ``sort_by`` orders
    rows within each file so Parquet statistics can skip row groups.
    """
    if partition_by and files_per_partition:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in (bucket_by or df.columns)]),
                        F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in partition_by], spread)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_split(checked: DataFrame, path: str, flag: str = "accepted") -> tuple[str, str]:
    """Write the rows of a checked table apart by a boolean flag, in one pass.

    The table is written once, partitioned by ``flag``: accepted rows land in
    ``<path>/<flag>=true`` and the others, with their reasons, in
    ``<path>/<flag>=false``. Returns those two folders.
    """
    checked.write.mode("overwrite").partitionBy(flag).parquet(path)
    base = path.rstrip("/")
    return f"{base}/{flag}=true", f"{base}/{flag}=false"
