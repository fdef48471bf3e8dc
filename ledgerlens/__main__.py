"""Run one named job from the command line.

    python -m ledgerlens orders.rfm /data/sales --show 20
    python -m ledgerlens reports.inventory_report /data/sales --output /out/inventory --format csv

The job is ``<module>.<function>`` from ``ledgerlens.plans``; it reads the
tables of the data folder.  ``--output`` writes the result (Parquet by
default); ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from ledgerlens.session import build_session
from ledgerlens.sources.csv_files import write_csv

MODULES = ("orders", "uploads", "explore", "reports", "forecasts")


def list_jobs() -> list[str]:
    names = []
    for module_name in MODULES:
        module = importlib.import_module(f"ledgerlens.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                names.append(f"{module_name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description="Run a ledgerlens job.")
    parser.add_argument("job", nargs="?", help="<module>.<function>, e.g. orders.rfm; omit to list jobs")
    parser.add_argument("data", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(list_jobs()))
        return
    if args.job not in list_jobs() or not args.data:
        parser.error("give a job from the list (run without arguments) and a data folder")
    module_name, function_name = args.job.split(".", 1)
    job = getattr(importlib.import_module(f"ledgerlens.plans.{module_name}"), function_name)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    result = job(spark, args.data)
    if args.output and args.format == "csv":
        write_csv(result, args.output)
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
