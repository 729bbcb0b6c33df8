"""Run one job from the command line.

    python -m pulsegauge list
    python -m pulsegauge run JOB DATA_DIR [--output PATH] [--show N]
    spark-submit --py-files pulsegauge.zip pulsegauge/__main__.py run JOB DATA_DIR --output PATH

``DATA_DIR`` holds ``posts``, ``interactions`` and ``accounts`` as Parquet.
With ``--output`` the result is written there as Parquet (the path must not
exist yet); otherwise its first rows are printed.  Jobs that write their own
tables put them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from pulsegauge.plans import incremental, ingestion, jobs, reports, streams
from pulsegauge.session import build_session


def _find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """All public functions of the plan modules that need a session and a data folder only and return rows."""
    found = {}
    for module in (incremental, ingestion, jobs, reports, streams):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or job.__module__ != module.__name__:
                continue
            signature = inspect.signature(job)
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if needed == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[name] = job
    return found


JOBS = _find_jobs()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulsegauge", description="Post engagement analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = build_session(app_name=f"pulsegauge-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
