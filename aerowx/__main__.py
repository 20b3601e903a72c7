"""Run one named job over a table folder and write its result.

    python -m aerowx JOB TABLES_DIR OUT_DIR [--format parquet|json|csv]
    python -m aerowx --list

JOB is any job of ``aerowx.plans`` taking (spark, tables_dir), for example
``monthly_report``, ``flights`` or ``ingest_sbs_lines``.  Submit it with
spark-submit on a cluster; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerowx.plans import aircraft, dashboard, ingest, maintenance, readings, reports, weekly

PLAN_MODULES = (ingest, readings, aircraft, dashboard, weekly, reports, maintenance)


def jobs() -> dict:
    """Every plan function whose parameters start with (spark, tables_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_folder = sig.return_annotation in ("str", str)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and not returns_folder:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerowx", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    parser.add_argument("--as-of", help="report time, ISO text (UTC when no zone), for jobs that take one")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_dir or not args.out_dir:
        parser.error(f"need a job from --list, a tables folder and an output folder (got {args.job!r})")

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"aerowx {args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    job = available[args.job]
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} has a fixed report time")
        from aerowx.functions.timefmt import to_instant

        kwargs["as_of"] = to_instant(args.as_of)
    result = job(spark, args.tables_dir, **kwargs)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
