"""Run one job from the command line.

    python -m complaintlens <job> <data_dir> [--out PATH] [--show N] [--master URL]

``<job>`` is a job function of ``complaintlens.plans`` (for example
``count_by_company`` or ``bulk_load``); ``<data_dir>`` holds the job's
tables as ``<table>.parquet``. The result is written as Parquet to
``--out``, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from complaintlens.session import build_session

PLAN_MODULES = ("reports", "ingest", "changes", "streams", "text", "review", "curation")


def jobs() -> dict[str, object]:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"complaintlens.plans.{name}")
        for attr, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not attr.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="complaintlens", description="Run a complaint job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, for runs outside a cluster")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = available[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
