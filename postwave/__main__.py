"""Command line: ``python -m postwave <job> <table_dir> [--output DIR] [--every SECONDS] [--param key=value ...] [--show N]``.

Runs one ready-made job over the tables in ``table_dir`` and prints its
first rows.  With ``--output`` its results stay in a folder of that place, and
a streaming job run again with the same folder goes on with the files that are
new; ``--every`` repeats the job at an interval.  ``--param`` sets a job parameter (``lang=es``, ``k=5``,
``delay_s=120``); whole numbers and decimals are passed as numbers.  Set
``spark.checkpoint.dir`` (for example through ``spark-submit --conf``) to
the shared folder for job outputs.
"""

from __future__ import annotations

import argparse
import time

from postwave.plans.catalog import JOB_NAMES, job
from postwave.session import OUTPUT_DIR_KEY, build_session


def parse_param(text: str) -> tuple[str, object]:
    """``key=value`` with the value as an int, a float or the text itself."""
    key, sep, value = text.partition("=")
    if not sep or not key:
        raise argparse.ArgumentTypeError(f"expected key=value, got {text!r}")
    for kind in (int, float):
        try:
            return key, kind(value)
        except ValueError:
            pass
    return key, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postwave")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("table_dir")
    parser.add_argument("--param", action="append", type=parse_param, default=[])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", help="folder for the job's results and checkpoints")
    parser.add_argument("--every", type=float, help="run again so many seconds after each start, until interrupted")
    args = parser.parse_args(argv)
    spark = build_session(f"postwave-{args.job}")
    if args.output:
        spark.conf.set(OUTPUT_DIR_KEY, args.output)
    try:
        while True:
            started = time.monotonic()
            job(args.job)(spark, args.table_dir, **dict(args.param)).show(args.show, truncate=False)
            if not args.every:
                break
            time.sleep(max(0.0, started + args.every - time.monotonic()))
    finally:
        if args.output:
            spark.conf.unset(OUTPUT_DIR_KEY)


if __name__ == "__main__":
    main()
