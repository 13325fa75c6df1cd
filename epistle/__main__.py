"""Run one job from the command line.

    python -m epistle <job> <data_dir> [--show N] [--save PATH --format parquet|csv|json]
    python -m epistle report-directory <mail directory> [--settings FILE --mailboxes K]
    python -m epistle --list

With ``spark-submit`` the cluster's session settings apply; run locally, a
``local[*]`` session is started.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    # Run as a file (spark-submit epistle/__main__.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from epistle.jobs import JOBS
from epistle.session import build_session
from epistle.sources.settings import DEFAULT_SETTINGS
from epistle.sources.sinks import FORMATS, write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epistle", description="E-mail archive analytics on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--save", help="also write the result as a new version below this folder")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--settings", default=DEFAULT_SETTINGS, help="settings file, for report-directory")
    parser.add_argument("--mailboxes", type=int, help="number of mailboxes, for report-directory (default: all)")
    parser.add_argument("--master", help="Spark master when not run through spark-submit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master)
    chosen = (args.settings, args.mailboxes) if args.job == "report-directory" else ()
    result = JOBS[args.job](spark, args.data_dir, *chosen)
    if args.save:
        print(f"saved {write_table(result, args.save, args.format)}")
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
