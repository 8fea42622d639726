"""Run any job by name.

    python -m civicbeat.cli kpi_arrest_rate --landing /data/landing --show 20
    python -m civicbeat.cli refresh_dashboard --landing /data/landing --period 2018-01-01 2018-12-31
    python -m civicbeat.cli build_warehouse --landing /data/landing
    python -m civicbeat.cli fact_union --landing /data/landing --output /data/out/fact_union

Jobs are the functions of ``civicbeat.jobs`` and ``civicbeat.streaming.jobs``;
``--list`` prints them.  ``--output`` writes the result as Parquet
(replacing the folder), ``--show`` prints the first rows.  ``--period`` sets
the first and last day of a report that covers a period.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from civicbeat import jobs
from civicbeat.session import build_session
from civicbeat.streaming import jobs as stream_jobs


def registry() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicbeat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--landing", help="folder holding the landed feeds")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--period", nargs=2, type=dt.date.fromisoformat, metavar=("FIRST", "LAST"),
                        help="first and last day (yyyy-mm-dd) of a report on a period")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    known = registry()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in known or not args.landing:
        parser.error("give a known job and --landing")
    options = {"period": tuple(args.period)} if args.period else {}
    if options and "period" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} takes no period")
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.landing, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count(), "rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
