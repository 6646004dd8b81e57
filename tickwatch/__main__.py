"""Run one job over a folder of stored tables.

    python -m tickwatch JOB FOLDER [--out PATH] [--show N] [--master URL]

``JOB`` is the name of a job in ``tickwatch.plans`` (``--list`` prints them).
With ``--out`` the result is written there as Parquet; otherwise the first
``--show`` rows are printed. On a cluster, submit with ``spark-submit`` and
leave ``--master`` out so the launcher's settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import features, lookups, models, stores, streams, surveillance

MODULES = (surveillance, features, models, stores, lookups, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    from pyspark.sql import SparkSession

    from .session import build_session, ensure_utc

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    ensure_utc(spark)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
