"""Run one job from the command line.

    python -m samebytes dedup_dataset /data/tables --out /shared/results/plan
    python -m samebytes dedup_directory /mnt/trainset --out /shared/results/plan
    python -m samebytes --list

The job's result is written as Parquet to ``--out`` (or shown when omitted).
Jobs that write their own tables and messages put them below
``spark.checkpoint.dir``, which should be set with ``--conf`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from samebytes.plans import channels, dataset, directory, export, reports
from samebytes.session import build_session

_MODULES = (dataset, channels, reports, export)


def _jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    jobs["dedup_directory"] = directory.dedup_directory
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="samebytes", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("source", nargs="?", help="data folder of tables, or the dataset root for dedup_directory")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"samebytes-{args.job}", args.master, conf)
    result = jobs[args.job](spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
