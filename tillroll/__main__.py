"""Run one job from the command line (for example under spark-submit).

    python -m tillroll build_sales_warehouse /data/landed --warehouse /data/warehouse
    python -m tillroll sales_share_by_store_type /data/landed --warehouse /data/warehouse --show 20
    python -m tillroll revenue_by_store /data/landed --output /data/reports/revenue_by_store

Without ``--output`` the result is shown; with it, the result becomes the current
version of the table there, which ``tillroll.sources.sinks.read_table`` opens.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import (categories, checks, estimates, forecast, geography, identity, ingest, insights, loads,
                            reports, steps)
from tillroll.plans.warehouse import build_sales_warehouse
from tillroll.session import build_session
from tillroll.sources.sinks import replace_table
from tillroll.streaming import jobs as streams

MODULES = (loads, reports, insights, checks, estimates, identity, categories, geography, forecast, ingest, streams,
           steps)


def job_table() -> dict:
    """Every public job: functions whose first parameters are (spark, source_dir)."""
    found = {"build_sales_warehouse": build_sales_warehouse}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one retail warehouse job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder of landed sources (<name>.parquet)")
    parser.add_argument("--warehouse", help="warehouse folder to write to or read from")
    parser.add_argument("--output", help="write the result to this table instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master (defaults to the submitting environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {"warehouse": args.warehouse} if args.warehouse and "warehouse" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
