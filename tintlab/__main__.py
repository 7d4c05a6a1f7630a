"""Run one job from the command line and write its result.

    spark-submit --py-files tintlab.zip -m tintlab qc_overview /data/quality --out /reports/qc_overview
    python -m tintlab --list

The result is written as Parquet to ``--out`` (a new folder), or the first rows
are printed with ``--show``. Jobs that need a work folder use the cluster's
``spark.checkpoint.dir``; ``--checkpoint-dir`` sets one where the cluster has none.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from tintlab import jobs
from tintlab.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="tintlab", description="Run a quality-data job over a tables folder.")
    parser.add_argument("job", nargs="?", choices=sorted(found))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--checkpoint-dir", help="work folder when spark.checkpoint.dir is not set")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tintlab").setLevel(logging.INFO)  # loads report what they did
    if args.list or not args.job:
        for name in sorted(found):
            print(name)
        return 0
    if not args.tables_dir or not (args.out or args.show):
        parser.error("give a tables folder and --out or --show")

    from tintlab.session import build_session

    spark = build_session(app_name=f"tintlab-{args.job}")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
