"""Run one named job from the command line and write its result.

    python -m earshot listening_report /data/landed /data/out/report --format parquet

The job reads the landed tables under the given folder; the result is
written as Parquet (default) or JSON Lines with null fields kept. Loaders and
streams given ``--run-dir`` go on where the last call with that folder ended.
"""

from __future__ import annotations

import argparse
import inspect

from earshot.plans import feed_jobs, history_jobs, ingest_jobs, stream_jobs, upload_jobs

# Keeps the state of long streams on disk rather than in executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_MODULES = (history_jobs, upload_jobs, ingest_jobs, feed_jobs, stream_jobs)


def jobs() -> dict:
    """Every public job of the plans modules that takes ``(spark, base_dir)`` and perhaps ``run_dir``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) in (["spark", "base_dir"], ["spark", "base_dir", "run_dir"]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m earshot", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and outputs")
    parser.add_argument("--run-dir", help="folder in which a loader or stream keeps its state between calls")
    args = parser.parse_args(argv)
    job = known[args.job]
    if args.run_dir and "run_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state between calls")
    options = {"run_dir": args.run_dir} if args.run_dir else {}

    from pyspark.sql import SparkSession

    from earshot.sources.sinks import write_reports

    running = SparkSession.getActiveSession()
    builder = (
        SparkSession.builder.appName(f"earshot-{args.job}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    )
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    try:
        write_reports(job(spark, args.tables, **options), args.output, args.format)
    finally:
        if running is None:
            spark.stop()


if __name__ == "__main__":
    main()
