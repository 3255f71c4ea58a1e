"""Run one job from the command line.

    python -m routewatch JOB DATA_DIR [--output PATH] [--master URL] [--rows N]

JOB is the name of a job in ``routewatch.plans`` (for example route_window_stress,
enrich_transactions, train_risk_models). Without --output the first rows are
shown; with it the result is written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import inspect
import pkgutil

import routewatch.plans
from routewatch.session import build_session


def find_job(name: str):
    """The job function of that name in the plans package."""
    for info in pkgutil.iter_modules(routewatch.plans.__path__):
        if info.name.endswith("_sql") or info.name == "inputs":
            continue
        module = importlib.import_module(f"routewatch.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and inspect.getmodule(fn) is module and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"no job named {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m routewatch")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    job = find_job(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
