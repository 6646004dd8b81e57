"""Keyed stores: insert-or-replace, insert-if-absent and merges.

Parquet has no MERGE, so every store operation is a pure function of the
stored rows and the incoming rows, with an explicit arrival order. Latest and
first per key resolve with ``max``/``min`` over a struct led by the arrival
column, a grouped aggregate that Spark pre-aggregates per partition, so a hot
key (many redeliveries of one id) never sits whole in one task. Replaying the
same input gives the same table, which makes every write idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_timestamp, reasons
from ..schemas import DAILY_BAR_COLUMNS, DAILY_BAR_DECIMALS, INSTRUMENT_COLUMNS


def pick_per_key(rows: DataFrame, keys: Sequence[str], arrival: Column | str,
                 last: bool = True) -> DataFrame:
    """The row with the greatest (``last``) or least arrival per key."""
    arrival = F.col(arrival) if isinstance(arrival, str) else arrival
    rest = [c for c in rows.columns if c not in keys]
    packed = F.struct(arrival.alias("__order"), *[F.col(c) for c in rest])
    agg = (F.max if last else F.min)(packed).alias("__row")
    return (rows.groupBy(*keys).agg(agg)
            .select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in rest])
            .select(*rows.columns))


def non_null_keys(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def upsert_trades(incoming: DataFrame, existing: DataFrame | None = None,
                  arrival: str = "ingested_at") -> tuple[DataFrame, DataFrame]:
    """Archive trades by ``trade_id``: the latest delivery wins.

    Returns ``(archive, rejected)``; rows without a trade_id are rejected.
    Deliveries equal in trade_id and arrival are the same delivery.
    """
    from .bars import archive_view

    rows = incoming if existing is None else existing.unionByName(incoming)
    rejected = rows.where(F.col("trade_id").isNull()).withColumn("reason", F.lit("trade_id_null"))
    return archive_view(rows, arrival), rejected


def upsert_alerts(decoded: DataFrame, key: Sequence[str] = ("alert_id", "alert_type"),
                  arrival: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Latest-alerts table: per key, the decoded fields of the last-arriving record.

    ``decoded`` holds the payload columns plus the record columns that give
    arrival order (append time, partition, offset). Records with a NULL key
    field are rejected. ``key=("alert_id",)`` keeps one row per alert id.
    """
    from ..sources.messages import record_arrival
    from ..schemas import ALERT_FIELDS

    arrival = record_arrival() if arrival is None else arrival
    staged = decoded.select(*ALERT_FIELDS, arrival.alias("__arrival"))
    ok = non_null_keys(key)
    latest = pick_per_key(staged.where(ok), list(key), "__arrival", last=True).drop("__arrival")
    rejected = staged.where(~ok).drop("__arrival").withColumn("reason", F.lit("key_null"))
    return latest, rejected


def history_rows(records: DataFrame, created_at=None) -> DataFrame:
    """Alert payloads in the history's shape: description NULL as '', amounts to 2 places."""
    return records.select(
        "alert_id", "symbol", "alert_type", "severity",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.col("price").try_cast("decimal(10,2)").alias("price"),
        "volume",
        F.col("threshold_value").try_cast("decimal(10,2)").alias("threshold_value"),
        "detected_at",
        F.lit(False).alias("investigated"),
        F.lit(None).cast("string").alias("investigation_notes"),
        as_timestamp(created_at).alias("created_at"),
    )


def append_alert_history(decoded: DataFrame, history: DataFrame, created_at=None,
                         arrival: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows to append to the history: the first-arriving record of each new alert_id.

    Records need a non-NULL alert_id, alert_type, severity and detected_at;
    others are returned as rejects with a reason. An alert_id already in the
    history is never appended again, so appending the same records twice
    appends nothing the second time.
    """
    from ..sources.messages import record_arrival
    from ..schemas import ALERT_FIELDS

    arrival = record_arrival() if arrival is None else arrival
    staged = decoded.select(*ALERT_FIELDS, arrival.alias("__arrival"))
    why = reasons(
        ("alert_id_null", F.col("alert_id").isNull()),
        ("alert_type_null", F.col("alert_type").isNull()),
        ("severity_null", F.col("severity").isNull()),
        ("detected_at_null", F.col("detected_at").isNull()),
    )
    checked = staged.withColumn("reasons", why)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0).drop("__arrival")
    first = pick_per_key(valid, ["alert_id"], "__arrival", last=False).drop("__arrival")
    # The history grows without bound while a batch of alerts is small: find the
    # batch's ids already stored by probing the history with the batch's ids
    # (broadcast when their count allows), then drop those, instead of
    # shuffling the whole history against the batch.
    from .joins import join_small

    stored = join_small(history.select("alert_id"), first.select("alert_id"), "alert_id", "left_semi")
    new = first.join(stored, "alert_id", "left_anti")
    return history_rows(new, created_at), rejected


def to_stored_daily(bars: DataFrame) -> DataFrame:
    """Daily bars at the stored decimal scales (rounded half up; overflow gives NULL)."""
    return bars.select(*[
        F.col(c).try_cast(DAILY_BAR_DECIMALS[c]).alias(c) if c in DAILY_BAR_DECIMALS else F.col(c)
        for c in DAILY_BAR_COLUMNS
    ])


def merge_daily_bars(existing: DataFrame, increments: DataFrame, overlap_only: bool = False) -> DataFrame:
    """Upsert daily-bar increments on ``(symbol, trade_date)``.

    A new key is inserted; an existing one keeps its open, takes the greater
    high and the lesser low (a NULL side skipped), adds volume and count (NULL
    if either side is NULL) and takes close, change and volatility from the
    increment. Increments must be disjoint from what the table already holds.
    ``overlap_only`` returns only the keys present on both sides.
    """
    inc = to_stored_daily(increments).alias("i")
    old = existing.select(*DAILY_BAR_COLUMNS).alias("e")
    keys = ["symbol", "trade_date"]
    how = "inner" if overlap_only else "full"
    joined = old.join(inc, [F.col(f"e.{k}") == F.col(f"i.{k}") for k in keys], how)
    both = F.col("e.trade_date").isNotNull() & F.col("i.trade_date").isNotNull()

    def pick(c, merged):
        return F.when(both, merged).when(F.col("e.trade_date").isNotNull(), F.col(f"e.{c}")) \
            .otherwise(F.col(f"i.{c}"))

    return joined.select(
        F.coalesce(F.col("e.symbol"), F.col("i.symbol")).alias("symbol"),
        F.coalesce(F.col("e.trade_date"), F.col("i.trade_date")).alias("trade_date"),
        pick("open_price", F.col("e.open_price")).alias("open_price"),
        pick("close_price", F.col("i.close_price")).alias("close_price"),
        pick("high_price", F.greatest("e.high_price", "i.high_price")).alias("high_price"),
        pick("low_price", F.least("e.low_price", "i.low_price")).alias("low_price"),
        pick("total_volume", F.col("e.total_volume") + F.col("i.total_volume")).alias("total_volume"),
        pick("trade_count", F.col("e.trade_count") + F.col("i.trade_count")).alias("trade_count"),
        pick("price_change_pct", F.col("i.price_change_pct")).alias("price_change_pct"),
        pick("volatility", F.col("i.volatility")).alias("volatility"),
    )


def _length_over(c: str, n: int) -> Column:
    return F.char_length(F.col(c)) > F.lit(n)


def load_instruments(instruments: DataFrame, feed: DataFrame, loaded_at=None) -> tuple[DataFrame, DataFrame]:
    """Add feed lines whose symbol is not yet listed; existing rows stay unchanged.

    Lines are taken in ``line_no`` order. A line is rejected, with reasons,
    when symbol, symbol_full or name is NULL or too long, or its symbol_full
    is already taken (by a listed instrument or an earlier added line). Of the
    remaining lines, the first per symbol is added unless that symbol is listed.

    Whether a line's symbol_full is taken can depend on which earlier lines
    were added, so the lines are settled in rounds: each round adds every
    pending line that is the earliest pending line for both its symbol and its
    symbol_full, which is always safe, then settles what that decides. The
    earliest pending line always qualifies, so every round makes progress;
    real feeds settle in one or two rounds. Returns ``(instruments, rejected)``.
    """
    stamp = as_timestamp(loaded_at)
    why = reasons(
        ("symbol_null", F.col("symbol").isNull()),
        ("symbol_full_null", F.col("symbol_full").isNull()),
        ("name_null", F.col("name").isNull()),
        ("symbol_length", _length_over("symbol", 10)),
        ("symbol_full_length", _length_over("symbol_full", 20)),
        ("name_length", _length_over("name", 100)),
    )
    checked = feed.withColumn("reasons", why)
    bad = checked.where(F.size("reasons") > 0)
    listed_symbols = instruments.select("symbol")
    listed_fulls = instruments.select("symbol_full")
    pending = (checked.where(F.size("reasons") == 0).drop("reasons")
               .join(listed_symbols, "symbol", "left_anti"))
    taken = pending.join(listed_fulls, "symbol_full", "left_semi") \
        .withColumn("reasons", F.array(F.lit("symbol_full_taken")))
    pending = pending.join(listed_fulls, "symbol_full", "left_anti")

    from ..session import checkpoint_root

    checkpoint_root(feed.sparkSession)
    added = None
    rejected_late = None
    while True:
        # Each round builds on the last; checkpointing cuts the growing lineage.
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
        first_sym = F.min("line_no").over(_w("symbol"))
        first_full = F.min("line_no").over(_w("symbol_full"))
        ranked = pending.withColumns({"fs": first_sym, "ff": first_full})
        now = ranked.where((F.col("line_no") == F.col("fs")) & (F.col("line_no") == F.col("ff"))) \
            .drop("fs", "ff")
        added = now if added is None else added.unionByName(now)
        rest = pending.join(now.select("line_no"), "line_no", "left_anti")
        # Later lines for a symbol just added are not added (the symbol is listed now).
        rest = rest.join(now.select("symbol"), "symbol", "left_anti")
        # Later lines reusing a symbol_full just added are rejected.
        clash = rest.join(now.select("symbol_full"), "symbol_full", "left_semi") \
            .withColumn("reasons", F.array(F.lit("symbol_full_taken")))
        rejected_late = clash if rejected_late is None else rejected_late.unionByName(clash)
        pending = rest.join(now.select("symbol_full"), "symbol_full", "left_anti")
    if added is None:
        added = pending.limit(0)
    new_rows = added.select(
        "symbol", "symbol_full", "name", "sector", "base_price", "volatility",
        stamp.alias("created_at"), stamp.alias("updated_at"))
    result = instruments.select(*INSTRUMENT_COLUMNS).unionByName(new_rows)
    rejected = bad.unionByName(taken)
    if rejected_late is not None:
        rejected = rejected.unionByName(rejected_late)
    return result, rejected


def _w(c: str):
    from pyspark.sql import Window
    return Window.partitionBy(c)


def register_model(registry: DataFrame, registration: DataFrame, created_at=None) -> DataFrame:
    """Append model versions; a ``(model_name, version)`` already present is refused.

    ``registration`` has the registry's columns except ``created_at``;
    ``hyperparameters`` may be a map, stored as JSON text, and ``active``
    defaults to true. Metrics are stored rounded half up to 4 places. Raises
    ``ValueError`` when any registration repeats a stored version.
    """
    reg = registration
    optional = {"accuracy": "double", "precision_score": "double", "recall": "double",
                "f1_score": "double", "model_path": "string", "hyperparameters": "string",
                "active": "boolean"}
    for c, t in optional.items():
        if c not in reg.columns:
            reg = reg.withColumn(c, F.lit(None).cast(t))
    hp = F.col("hyperparameters")
    if dict(reg.dtypes).get("hyperparameters", "string").startswith("map"):
        hp = F.to_json(hp)
    new = reg.select(
        "model_name", "version", "model_type",
        *[F.col(m).try_cast("decimal(5,4)").alias(m)
          for m in ("accuracy", "precision_score", "recall", "f1_score")],
        "training_date",
        F.coalesce(F.col("active"), F.lit(True)).alias("active"),
        "model_path", hp.cast("string").alias("hyperparameters"),
        as_timestamp(created_at).alias("created_at"),
    )
    unnamed = new.where("model_name is null or version is null or model_type is null or training_date is null")
    if not unnamed.isEmpty():
        raise ValueError("a model version needs its name, version, type and training date")
    repeated = new.groupBy("model_name", "version").count().where("count > 1")
    if not repeated.isEmpty():
        raise ValueError("a model version is registered twice at once")
    clash = new.join(registry.select("model_name", "version"), ["model_name", "version"], "left_semi")
    if not clash.isEmpty():
        dup = clash.select("model_name", "version").first()
        raise ValueError(f"model version already registered: {dup['model_name']} {dup['version']}")
    return registry.unionByName(new.select(*registry.columns))

